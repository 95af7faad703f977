-- Each script's first error and the last error of its Spark log, by the site's rules.
-- uses: errors
SELECT s.line AS script_error_message, k.line AS spark_error_message, k.description AS spark_error_description,
       s.file_path AS script_file_path, s.spark_logfile
FROM errors s
LEFT JOIN errors k ON k.source = 'spark' AND k.is_last AND k.file_path = replace(s.spark_logfile, '\', '/')
WHERE s.source = 'script' AND s.error_number = 1
