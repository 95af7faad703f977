-- The signature and client of each task that has one.
SELECT DISTINCT task_id, value AS signature, substr(value, 1, 7) AS client_id
FROM task_parameters
WHERE name = 'pipeline_signature' AND value IS NOT NULL
