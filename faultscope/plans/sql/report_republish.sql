-- uses: runs_and_failures, subscription_settings
WITH members AS (
    SELECT *, as_of >= DATE '2024-10-01' AS is_corrected
    FROM subscription_settings, (SELECT DISTINCT client_id FROM runs_and_failures)
    WHERE CASE WHEN is_corrected THEN list_bool_or([starts_with(client_id, piece) FOR piece IN pieces])
               ELSE try(regexp_matches(client_id, pattern)) END
)
SELECT subscription_id, date_end, name, count(run) AS count_runs, count(failure) / count(run) AS failure_rate
FROM runs_and_failures
JOIN members USING (client_id)
WHERE ts >= date_start AND CASE WHEN is_corrected THEN ts::DATE <= date_end ELSE ts <= date_end END
GROUP BY subscription_id, date_end, name
HAVING count(run) >= 10
