WITH windowed AS (
    SELECT host, event_name, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM task_events e JOIN tasks ON id = e.task_id
    WHERE ts IS NOT NULL AND host IS NOT NULL
)
SELECT host, window_start, count(*) FILTER (event_name = 'RUNNING') AS count_runs,
       count(*) FILTER (event_name = 'FAILED') AS count_failed, count_failed / count_runs AS failure_rate
FROM windowed
GROUP BY host, window_start
HAVING count_runs >= 10 AND 2 * count_failed >= count_runs
