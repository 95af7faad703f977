-- Each RUNNING event with the end that directly follows it, if any.
WITH ordered AS (
    SELECT *, lead(event_name) OVER along_task AS next_state, lead(ts) OVER along_task AS next_ts
    FROM (SELECT DISTINCT * FROM task_events
          WHERE event_name IN ('RUNNING', 'DONE', 'FAILED') AND task_id IS NOT NULL AND ts IS NOT NULL)
    WINDOW along_task AS (PARTITION BY task_id ORDER BY ts, event_id)
)
SELECT event_id, task_id, row_number() OVER (PARTITION BY task_id ORDER BY ts, event_id) AS attempt,
       ts AS started_at, CASE WHEN next_state <> 'RUNNING' THEN next_ts END AS ended_at,
       CASE WHEN next_state <> 'RUNNING' THEN next_state ELSE 'UNFINISHED' END AS outcome,
       (epoch_us(ended_at) - epoch_us(ts)) / 1e6 AS seconds
FROM ordered
WHERE event_name = 'RUNNING'
