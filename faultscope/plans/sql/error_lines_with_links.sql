-- uses: errors
SELECT file_path, pos, error_number, line, spark_logfile, link_pos FROM errors WHERE source = 'script'
