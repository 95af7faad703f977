-- Each run and failure once for every level of the report at which its keys aren't null.
-- uses: runs_and_failures
SELECT level, ts, client_id AS client, run, failure,
       CASE WHEN level = 'name' THEN name END AS name,
       CASE WHEN level LIKE 'host%' THEN host END AS host,
       CASE WHEN level LIKE '%client_id' THEN client_id END AS client_id,
       CASE WHEN level = 'pipeline_signature' THEN signature END AS signature
FROM (SELECT *, unnest(['name', 'host', 'host_client_id', 'client_id', 'pipeline_signature']) AS level
      FROM runs_and_failures) e
WHERE level NOT LIKE 'host%' OR e.host IS NOT NULL
