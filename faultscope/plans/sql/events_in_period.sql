SELECT event_id, task_id, event_name, ts, ts <= TIMESTAMP '2024-03-31' AS in_default_period
FROM task_events
WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-04-01'
