WITH failures AS (
    SELECT host, e.*, coalesce(ts > lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM task_events) e JOIN tasks ON id = e.task_id
    WHERE event_name = 'FAILED' AND ts IS NOT NULL AND host IS NOT NULL
)
SELECT host, min(ts) AS started_at, max(ts) AS last_failed_at, count(*) AS failures, count(DISTINCT task_id) AS tasks
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY ts) AS burst FROM failures)
GROUP BY host, burst
HAVING count(*) >= 3
