-- uses: signatures
SELECT coalesce(strftime(ts, '%Y-%m'), 'unknown') AS yearmo,
       CASE WHEN signature IS NULL THEN 'no_signature'
            WHEN NOT regexp_matches(lower(signature), '5[-_]support_files') THEN 'no_marker'
            WHEN name IS NULL THEN 'no_task_name'
            WHEN starts_with(name, 'client.') THEN 'client_task'
            ELSE 'kept' END AS reason,
       count(*) AS events, count(*) FILTER (event_name = 'RUNNING') AS count_runs,
       count(*) FILTER (event_name = 'FAILED') AS count_failed
FROM task_events e
LEFT JOIN signatures s ON s.task_id = e.task_id
LEFT JOIN tasks t ON t.id = e.task_id
GROUP BY ALL
