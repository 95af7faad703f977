-- uses: log_lines
WITH RECURSIVE files AS (
    SELECT file_path, arg_max(target, pos) FILTER (target IS NOT NULL) AS target,
           arg_max(line, pos) FILTER (is_error) AS last_error
    FROM log_lines WHERE source = 'spark' GROUP BY file_path
), walks AS (
    SELECT file_path, [file_path] AS visited, target, last_error FROM files
    UNION ALL
    SELECT w.file_path, list_append(visited, f.file_path), f.target, coalesce(f.last_error, w.last_error)
    FROM walks w JOIN files f ON f.file_path = w.target
    WHERE NOT list_contains(visited, f.file_path)
)
SELECT file_path, visited[-1] AS final_path, (len(visited) - 1)::INT AS hops,
       CASE WHEN target IS NULL THEN 'end' WHEN list_contains(visited, target) THEN 'cycle'
            ELSE 'missing' END AS ending,
       last_error
FROM walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY file_path)
