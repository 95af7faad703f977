WITH lines AS (
    SELECT DISTINCT * FROM script_lines
), openers AS (
    SELECT file_path, pos, lead(pos) OVER along_file AS end_pos,
           nullif(lead(line) OVER along_file, 'Traceback (most recent call last):') AS closing
    FROM lines
    WHERE NOT starts_with(line, ' ')
    WINDOW along_file AS (PARTITION BY file_path ORDER BY pos)
    QUALIFY line = 'Traceback (most recent call last):'
)
SELECT o.file_path, o.pos, count(f.pos)::INT AS frames, arg_max(f.line, f.pos) AS last_frame,
       string_split(closing, ': ')[1] AS exception_type,
       CASE WHEN contains(closing, ': ') THEN substr(closing, strpos(closing, ': ') + 2) END AS exception_message
FROM openers o
LEFT JOIN (FROM lines WHERE starts_with(line, '  File ')) f
       ON f.file_path = o.file_path AND f.pos > o.pos AND f.pos < coalesce(o.end_pos, f.pos + 1)
GROUP BY o.file_path, o.pos, closing
