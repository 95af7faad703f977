-- uses: runs_and_failures
WITH keyed AS (
    SELECT level, run, failure,
           CASE WHEN level LIKE 'yearmo%' THEN yearmo END AS yearmo,
           CASE WHEN level LIKE '%hour' THEN hour END AS hour,
           CASE WHEN level = 'dayofweek' THEN dayofweek END AS dayofweek,
           CASE WHEN level = 'yearmo_client_id' THEN client_id END AS client_id,
           CASE WHEN level = 'yearmo_name' THEN name END AS name
    FROM (SELECT *, unnest(['hour', 'dayofweek', 'yearmo', 'yearmo_client_id', 'yearmo_hour', 'yearmo_name']) AS level
          FROM runs_and_failures WHERE ts IS NOT NULL)
)
SELECT level,
       row_number() OVER (PARTITION BY level ORDER BY count(failure) / count(run) DESC, count(run) DESC,
                                                      yearmo, hour, dayofweek, client_id, name)::INT AS rank,
       yearmo, hour, dayofweek, client_id, name, count(run) AS count_runs, count(failure) / count(run) AS failure_rate
FROM keyed
GROUP BY level, yearmo, hour, dayofweek, client_id, name
HAVING count(run) >= 10
QUALIFY rank <= 30
