WITH taken AS (
    SELECT DISTINCT e.*, t.task_id AS label
    FROM task_events e LEFT JOIN tasks t ON t.id = e.task_id
    WHERE e.task_id IS NOT NULL AND ts IS NOT NULL
)
SELECT event_id, task_id, ts AS failed_at, recovered_at,
       (epoch_us(recovered_at) - epoch_us(ts)) / 1e6 AS seconds_to_recover
FROM (
    SELECT *, least(
        (SELECT min(d.ts) FROM taken d WHERE d.event_name = 'DONE' AND d.task_id = f.task_id AND d.ts > f.ts),
        (SELECT min(d.ts) FROM taken d WHERE d.event_name = 'DONE' AND d.label = f.label AND d.ts > f.ts)
    ) AS recovered_at
    FROM taken f
    WHERE event_name = 'FAILED'
)
