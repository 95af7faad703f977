-- uses: built_in_errors
WITH firsts AS (
    SELECT file_path, min(pos) AS pos, arg_min(line, pos) AS line
    FROM built_in_errors WHERE source = 'script' GROUP BY file_path
), linked AS (
    SELECT *, (SELECT string_split(arg_max(l.line, l.pos), ' ')[-1] FROM script_lines l
               WHERE l.file_path = f.file_path AND l.pos <= f.pos
                 AND contains(l.line, 'Redirecting Spark logging to S'))
               AS spark_logfile
    FROM firsts f
), lasts AS (
    SELECT file_path, arg_max(line, pos) AS message FROM built_in_errors WHERE source = 'spark' GROUP BY file_path
)
SELECT line AS script_error_message, message AS spark_error_message,
       CASE WHEN contains(lower(message), 'fetch') THEN 'Fetch failure while reading to or from disk'
            WHEN contains(lower(message), 'connection was forcibly closed') THEN 'Connection closed'
            WHEN message IS NOT NULL THEN 'Miscellaneous error' END AS spark_error_description,
       linked.file_path AS script_file_path, spark_logfile
FROM linked
LEFT JOIN lasts ON lasts.file_path = replace(spark_logfile, '\', '/')
