-- uses: errors
SELECT s.file_path AS script_file_path, s.logged_at AS failed_at, s.spark_logfile, k.logged_at AS spark_error_at,
       k.line AS spark_error_message
FROM (FROM errors WHERE source = 'script' AND error_number = 1) s
LEFT JOIN (FROM errors WHERE source = 'spark') k
       ON k.file_path = replace(s.spark_logfile, '\', '/') AND k.logged_at <= s.logged_at
QUALIFY row_number() OVER (PARTITION BY s.file_path ORDER BY k.logged_at DESC, k.pos DESC) = 1
