WITH moves AS (
    SELECT event_name AS from_state, lead(event_name) OVER along_task AS to_state,
           (epoch_us(lead(ts) OVER along_task) - epoch_us(ts)) / 1e6 AS seconds
    FROM (SELECT DISTINCT * FROM task_events WHERE task_id IS NOT NULL AND event_name IS NOT NULL AND ts IS NOT NULL)
    WINDOW along_task AS (PARTITION BY task_id ORDER BY ts, event_id)
)
SELECT from_state, to_state, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM moves
WHERE to_state IS NOT NULL
GROUP BY from_state, to_state
