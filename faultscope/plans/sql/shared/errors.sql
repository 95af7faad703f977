-- Each error line with the link and time in force, its place among its file's errors, and its cause.
-- uses: log_lines
WITH carried AS (
    SELECT *, last_value(link IGNORE NULLS) OVER so_far AS spark_logfile,
           max(CASE WHEN link IS NOT NULL THEN pos END) OVER so_far AS link_pos,
           last_value(stamp IGNORE NULLS) OVER so_far AS logged_at
    FROM log_lines
    WINDOW so_far AS (PARTITION BY source, file_path ORDER BY pos)
)
SELECT *, row_number() OVER (PARTITION BY source, file_path ORDER BY pos) AS error_number,
       pos = max(pos) OVER (PARTITION BY source, file_path) AS is_last,
       coalesce((SELECT arg_max(label, rule_id) FROM log_rules WHERE kind = 'cause' AND contains(lower(line), pattern)),
                'Miscellaneous error') AS description
FROM carried
WHERE is_error
