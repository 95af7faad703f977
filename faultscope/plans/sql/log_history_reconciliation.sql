-- uses: log_lines
WITH labelled AS (
    SELECT regexp_replace(string_split(file_path, '/')[-1], '\.log$', '') AS label, count(DISTINCT file_path) AS logs,
           count(DISTINCT file_path) FILTER (is_error) AS failing_logs
    FROM log_lines WHERE source = 'script' GROUP BY ALL
)
SELECT label, logs, failing_logs, count(DISTINCT event_id) AS failures,
       CASE WHEN count(id) = 0 THEN 'unknown_task'
            WHEN failures > 0 AND failing_logs = 0 THEN 'silent_failure'
            WHEN failures = 0 AND failing_logs > 0 THEN 'unreported_error'
            ELSE 'agree' END AS verdict
FROM labelled
LEFT JOIN tasks t ON t.task_id = label
LEFT JOIN task_events e ON e.task_id = t.id AND e.event_name = 'FAILED'
GROUP BY label, logs, failing_logs
