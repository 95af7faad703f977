-- uses: log_lines
WITH owned AS (
    SELECT *, max(pos) FILTER (stamp IS NOT NULL) OVER (PARTITION BY file_path ORDER BY pos) AS record_pos
    FROM log_lines WHERE source = 'spark'
)
SELECT file_path, record_pos AS pos, min(stamp) AS logged_at, string_split(arg_min(line, owned.pos), ' ')[3] AS level,
       count(*)::INT AS line_count, string_agg(line, chr(10) ORDER BY owned.pos) AS record_text,
       substr(arg_max(line, owned.pos) FILTER (starts_with(line, 'Caused by: ')), 12) AS root_cause
FROM owned
WHERE record_pos IS NOT NULL
GROUP BY file_path, record_pos
