SELECT task_id, max(value) FILTER (name = 'pipeline_signature') AS signature,
       max(value) FILTER (name = 'input_rows') AS input_rows, max(value) FILTER (name = 'mode') AS mode,
       max(value) FILTER (name = 'memory_gb') AS memory_gb, max(value) FILTER (name = 'period') AS period
FROM task_parameters
WHERE name IN ('pipeline_signature', 'input_rows', 'mode', 'memory_gb', 'period')
GROUP BY task_id
