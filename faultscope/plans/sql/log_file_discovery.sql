-- uses: workspace_roots
SELECT file_path, arg_min(workspace, length(workspace)) AS workspace, count(*) AS listings,
       octet_length(any_value(content)) AS size_bytes, modified_at
FROM log_files
JOIN workspace_roots ON starts_with(file_path, workspace || '/02_Logs/')
WHERE regexp_matches(file_path, '[^/]\.log$')
GROUP BY file_path, modified_at
