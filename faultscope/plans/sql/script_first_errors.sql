-- uses: errors
SELECT file_path, pos, line, spark_logfile FROM errors WHERE source = 'script' AND error_number = 1
