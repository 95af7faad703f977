-- The distinct error lines of both line tables, by the built-in indicators and false alarms.
SELECT *
FROM (SELECT 'script' AS source, * FROM script_lines UNION SELECT 'spark', * FROM spark_lines)
WHERE regexp_matches(lower(line), 'exception|error')
  AND NOT contains(line, 'Not validating SparkApp cache due to prior exception')
  AND NOT contains(line, 'failed with return code')
  AND NOT contains(line, 'ERROR: The process')
  AND NOT contains(line, 'During handling of the above exception, another exception occurred:')
  AND NOT contains(line, 'saved parquet references')
  AND NOT contains(line, 'Error_Ch')
  AND NOT contains(line, 'Global Macro launcher_')
  AND NOT contains(line, 'root|INFO|Exception while sending command')
