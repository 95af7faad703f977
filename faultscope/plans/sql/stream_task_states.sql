SELECT task_id, last(event_name ORDER BY ts, event_id) AS state, max(ts) AS state_at, min(ts) AS first_seen_at,
       count(*) FILTER (event_name = 'RUNNING') AS count_runs, count(*) FILTER (event_name = 'FAILED') AS count_failed
FROM (SELECT DISTINCT * FROM task_events)
WHERE task_id IS NOT NULL AND event_name IS NOT NULL AND ts IS NOT NULL
GROUP BY task_id
