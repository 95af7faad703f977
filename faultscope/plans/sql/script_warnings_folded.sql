SELECT file_path, count(DISTINCT pos) AS flagged_lines, min(pos) AS first_pos, arg_min(line, pos) AS first_line
FROM script_lines
WHERE regexp_matches(lower(line), 'exception|error|info:|warning:|note: (variable|invalid|library|merge statement|'
                     || 'a hardware|character|missing|division|mathematical|interact|sas set option obs=0)')
  AND NOT contains(line, 'Not validating SparkApp cache due to prior exception')
  AND NOT contains(line, 'failed with return code')
  AND NOT contains(line, 'ERROR: The process')
  AND NOT contains(line, 'During handling of the above exception, another exception occurred:')
  AND NOT contains(line, 'saved parquet references')
  AND NOT contains(line, 'Error_Ch')
  AND NOT contains(line, 'Global Macro launcher_')
  AND NOT contains(line, 'root|INFO|Exception while sending command')
GROUP BY file_path
