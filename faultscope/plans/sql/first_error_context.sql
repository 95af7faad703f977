-- uses: log_lines
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY pos) AS number FROM log_lines WHERE source = 'script'
)
SELECT file_path, pos, (number - min(number) FILTER (is_error) OVER (PARTITION BY file_path))::INT AS distance,
       line, is_error
FROM numbered
QUALIFY abs(distance) <= 3
