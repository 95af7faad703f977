-- uses: errors
SELECT source, template, count(*) AS error_lines, count(DISTINCT file_path) AS files, min(logged_at) AS first_seen,
       max(logged_at) AS last_seen, min(line) AS example
FROM errors
GROUP BY source, template
