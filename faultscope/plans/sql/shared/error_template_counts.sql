-- The exact number of error lines per template, repeated rows counted each.
-- uses: log_lines
SELECT template, count(*) AS lines
FROM (SELECT 'script' AS source, * FROM script_lines UNION ALL SELECT 'spark', * FROM spark_lines)
JOIN log_lines USING (source, file_path, pos)
WHERE is_error
GROUP BY template
