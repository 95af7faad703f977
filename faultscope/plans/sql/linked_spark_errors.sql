-- uses: errors
SELECT k.file_path, k.pos, k.line AS message, k.description, count(*) AS failing_scripts
FROM errors k
JOIN errors s ON s.source = 'script' AND s.error_number = 1 AND replace(s.spark_logfile, '\', '/') = k.file_path
WHERE k.source = 'spark' AND k.is_last
GROUP BY ALL
