-- uses: log_lines
SELECT a.event_id, a.task_id, a.started_at, a.ts AS failed_at, f.file_path AS script_file_path,
       f.first_error AS script_error_message
FROM (SELECT *, lag(ts) OVER along_task AS started_at
      FROM (SELECT DISTINCT * FROM task_events
            WHERE event_name IN ('RUNNING', 'DONE', 'FAILED') AND task_id IS NOT NULL AND ts IS NOT NULL)
      WINDOW along_task AS (PARTITION BY task_id ORDER BY ts, event_id)
      QUALIFY event_name = 'FAILED' AND lag(event_name) OVER along_task = 'RUNNING') a
LEFT JOIN tasks t ON t.id = a.task_id
LEFT JOIN (SELECT file_path, string_split(file_path, '/')[-1] AS log_name,
                  arg_min(stamp, pos) FILTER (stamp IS NOT NULL) AS began_at,
                  arg_min(line, pos) FILTER (is_error) AS first_error
           FROM log_lines WHERE source = 'script' GROUP BY file_path) f
       ON f.log_name = t.task_id || '.log' AND f.began_at BETWEEN date_trunc('second', a.started_at) AND a.ts
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY f.began_at, f.file_path) = 1
