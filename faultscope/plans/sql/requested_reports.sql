-- uses: level_events, checked_requests
SELECT request_id, level,
       row_number() OVER (PARTITION BY request_id, level
                          ORDER BY count(failure) / count(run) DESC, count(run) DESC,
                                   name, host, client_id, signature)::INT AS rank,
       name, host, client_id, signature, count(run) AS count_runs, count(failure) / count(run) AS failure_rate
FROM level_events
JOIN (SELECT * FROM checked_requests, (SELECT DISTINCT client FROM level_events)
      WHERE status = 'ok' AND try(regexp_matches(client, pattern))) USING (client)
WHERE (first_day IS NULL OR ts >= first_day) AND (last_day IS NULL OR ts <= last_day)
GROUP BY request_id, level, name, host, client_id, signature
HAVING count(run) >= 10
QUALIFY rank <= 30
