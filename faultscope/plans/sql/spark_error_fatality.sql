-- uses: log_lines
WITH links AS (
    SELECT DISTINCT file_path AS script, target, bool_or(is_error) OVER (PARTITION BY file_path) AS failing
    FROM log_lines WHERE source = 'script'
)
SELECT template, count(DISTINCT file_path) AS spark_logs, count(DISTINCT script) AS scripts,
       count(DISTINCT script) FILTER (failing) AS failing_scripts, failing_scripts / nullif(scripts, 0) AS fatality
FROM (FROM log_lines WHERE source = 'spark' AND is_error) e
LEFT JOIN links ON links.target = e.file_path
GROUP BY template
