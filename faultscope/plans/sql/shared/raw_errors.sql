-- The error lines of the raw log files, with the link in force and their cause.
-- uses: raw_lines
WITH carried AS (
    SELECT *, last_value(CASE WHEN contains(line, 'Redirecting Spark logging to S') THEN string_split(line, ' ')[-1] END
                         IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY pos) AS spark_logfile
    FROM raw_lines
)
SELECT *,
       coalesce((SELECT arg_max(label, rule_id) FROM log_rules WHERE kind = 'cause' AND contains(lower(line), pattern)),
                'Miscellaneous error') AS description
FROM carried
WHERE EXISTS (FROM log_rules WHERE kind = 'indicator' AND contains(lower(line), pattern))
  AND NOT EXISTS (FROM log_rules WHERE kind = 'false_alarm' AND contains(line, pattern))
