-- uses: raw_errors, workspace_roots
SELECT s.line AS script_error_message, k.line AS spark_error_message, k.description AS spark_error_description,
       s.file_path AS script_file_path, s.spark_logfile
FROM (FROM raw_errors QUALIFY pos = min(pos) OVER (PARTITION BY file_path)) s
LEFT JOIN (FROM raw_errors QUALIFY pos = max(pos) OVER (PARTITION BY file_path)) k
       ON k.file_path = replace(s.spark_logfile, '\', '/')
WHERE regexp_matches(s.file_path, '[^/]\.log$')
  AND EXISTS (FROM workspace_roots WHERE starts_with(s.file_path, workspace || '/02_Logs/'))
