WITH taken AS (
    SELECT host, ts::DATE AS day, event_name
    FROM task_events e JOIN tasks ON id = e.task_id
    WHERE event_name IN ('RUNNING', 'FAILED') AND ts IS NOT NULL AND host IS NOT NULL
), calendar AS (
    SELECT host, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM taken GROUP BY host
)
SELECT c.host, c.day, count(*) FILTER (event_name = 'RUNNING') AS count_runs,
       count(*) FILTER (event_name = 'FAILED') AS count_failed, count_failed / nullif(count_runs, 0) AS failure_rate
FROM calendar c
LEFT JOIN taken t ON t.host = c.host AND t.day BETWEEN c.day - 6 AND c.day
GROUP BY c.host, c.day
