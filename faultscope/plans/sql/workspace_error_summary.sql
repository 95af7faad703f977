-- uses: log_lines, workspace_roots
SELECT workspace, count(file_path) AS logs, count(*) FILTER (errors > 0) AS failing_logs,
       coalesce(sum(errors), 0)::BIGINT AS error_lines, failing_logs / nullif(logs, 0) AS failing_share
FROM (SELECT DISTINCT workspace FROM workspace_roots)
LEFT JOIN (SELECT file_path, count(*) FILTER (is_error) AS errors FROM log_lines WHERE source = 'script' GROUP BY ALL)
       ON starts_with(file_path, workspace || '/02_Logs/')
GROUP BY workspace
