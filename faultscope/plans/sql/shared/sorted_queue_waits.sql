-- Each host's waits from PENDING to the RUNNING event that directly follows, as a sorted list.
SELECT host, list(seconds ORDER BY seconds) AS waits
FROM (SELECT *, lead(event_name) OVER along_task AS next_state,
             (epoch_us(lead(ts) OVER along_task) - epoch_us(ts)) / 1e6 AS seconds
      FROM (SELECT DISTINCT * FROM task_events WHERE event_name IS NOT NULL AND ts IS NOT NULL)
      WINDOW along_task AS (PARTITION BY task_id ORDER BY ts, event_id)) e
JOIN tasks ON id = e.task_id
WHERE event_name = 'PENDING' AND next_state = 'RUNNING' AND host IS NOT NULL
GROUP BY host
