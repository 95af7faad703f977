-- uses: site_triage
SELECT name, CASE WHEN spark_logfile IS NULL THEN 'No link' ELSE coalesce(spark_error_description, 'No Spark error') END
           AS cause,
       count(DISTINCT script_file_path) AS logs
FROM site_triage
JOIN tasks ON task_id || '.log' = string_split(script_file_path, '/')[-1]
WHERE name IS NOT NULL
GROUP BY ALL
