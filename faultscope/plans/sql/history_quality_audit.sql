-- uses: signatures
SELECT 'repeated_event' AS check_name, count(*) AS checked_rows, count(*) - count(DISTINCT event_id) AS bad_rows
FROM task_events
UNION ALL SELECT 'event_without_ts', count(*), count(*) - count(ts) FROM task_events
UNION ALL SELECT 'stray_state', count(*),
                 count(*) - count(*) FILTER (event_name IN ('PENDING', 'RUNNING', 'DONE', 'FAILED', 'DISABLED'))
          FROM task_events
UNION ALL SELECT 'orphan_event', count(*), count(*) - count(id) FROM task_events e LEFT JOIN tasks ON id = e.task_id
UNION ALL SELECT 'repeated_parameter', count(*), count(*) - count(DISTINCT (task_id, name)) FROM task_parameters
UNION ALL SELECT 'orphan_parameter', count(*), count(*) - count(id)
          FROM task_parameters p LEFT JOIN tasks ON id = p.task_id
UNION ALL SELECT 'parameter_without_value', count(*), count(*) - count(value) FROM task_parameters
UNION ALL SELECT 'task_without_name', count(*), count(*) - count(name) FROM tasks
UNION ALL SELECT 'task_without_host', count(*), count(*) - count(host) FROM tasks
UNION ALL SELECT 'task_without_signature', count(*), count(*) - count(signature)
          FROM tasks LEFT JOIN signatures s ON s.task_id = id
UNION ALL SELECT 'task_without_events', count(*), count(*) - count(e.task_id)
          FROM tasks LEFT JOIN (SELECT DISTINCT task_id FROM task_events) e ON e.task_id = id
