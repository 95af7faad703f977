-- The events that reports cover, with their tasks.
-- uses: signatures
SELECT e.event_id, e.task_id, e.event_name, e.ts, s.signature, t.task_id AS task_name, t.name, t.host,
       hour(e.ts)::INT AS hour, (isodow(e.ts) - 1)::INT AS dayofweek, s.client_id,
       strftime(e.ts, '%Y-%m') AS yearmo
FROM task_events e
JOIN signatures s ON s.task_id = e.task_id
JOIN tasks t ON t.id = e.task_id
WHERE regexp_matches(lower(s.signature), '5[-_]support_files') AND NOT starts_with(t.name, 'client.')
