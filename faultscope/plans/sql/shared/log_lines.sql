-- The distinct lines of both line tables, with what the site's rules and the line itself say.
SELECT *,
       EXISTS (FROM log_rules WHERE kind = 'indicator' AND contains(lower(line), pattern))
           AND NOT EXISTS (FROM log_rules WHERE kind = 'false_alarm' AND contains(line, pattern)) AS is_error,
       CASE WHEN contains(line, 'Redirecting Spark logging to S') THEN string_split(line, ' ')[-1] END AS link,
       replace(link, '\', '/') AS target,
       CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(substr(line, 1, 19) AS TIMESTAMP) END AS stamp,
       regexp_replace(line, '[0-9]+', '#', 'g') AS template
FROM (SELECT 'script' AS source, * FROM script_lines UNION SELECT 'spark', * FROM spark_lines)
