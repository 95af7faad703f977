-- uses: raw_errors
SELECT modified_at::DATE AS day, description, count(*) AS error_lines, count(DISTINCT file_path) AS files
FROM raw_errors
GROUP BY ALL
