SELECT DISTINCT event_id, task_id, ts AS started_at, ts + INTERVAL 6 HOUR AS deadline
FROM task_events r
WHERE event_name = 'RUNNING' AND task_id IS NOT NULL AND ts + INTERVAL 6 HOUR < (SELECT max(ts) FROM task_events)
  AND NOT EXISTS (FROM task_events e
                  WHERE e.task_id = r.task_id AND e.event_name IN ('DONE', 'FAILED')
                    AND e.ts BETWEEN r.ts AND r.ts + INTERVAL 6 HOUR)
