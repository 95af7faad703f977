SELECT DISTINCT event_id, task_id, event_name, ts, ts::DATE AS day,
       CASE WHEN task_id IS NULL THEN 'no_task_id' WHEN event_name IS NULL THEN 'no_event_name'
            WHEN ts IS NULL THEN 'no_ts' END AS problem
FROM task_events
