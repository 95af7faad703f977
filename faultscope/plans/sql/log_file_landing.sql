-- uses: raw_lines
SELECT file_path, pos, line, encoding FROM raw_lines
