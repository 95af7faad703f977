-- The top 30 groups of each level over all history.
-- uses: level_events
SELECT level,
       row_number() OVER (PARTITION BY level ORDER BY count(failure) / count(run) DESC, count(run) DESC,
                                                      name, host, client_id, signature)::INT AS rank,
       name, host, client_id, signature, count(run) AS count_runs, count(failure) / count(run) AS failure_rate
FROM level_events
GROUP BY level, name, host, client_id, signature
HAVING count(run) >= 10
QUALIFY rank <= 30
