-- uses: log_lines
WITH files AS (
    SELECT source, file_path, bool_or(is_error) AS failing FROM log_lines GROUP BY ALL
), linked AS (
    SELECT target, count(DISTINCT file_path) AS scripts, count(DISTINCT file_path) FILTER (failing) AS failing_scripts
    FROM log_lines JOIN files USING (source, file_path)
    WHERE source = 'script' AND target IS NOT NULL
    GROUP BY target
)
SELECT coalesce(target, file_path) AS spark_path,
       CASE WHEN file_path IS NULL THEN 'missing' WHEN failing THEN 'errors' ELSE 'clean' END AS status,
       coalesce(scripts, 0) AS scripts, coalesce(failing_scripts, 0) AS failing_scripts
FROM linked
FULL JOIN (FROM files WHERE source = 'spark') ON file_path = target
