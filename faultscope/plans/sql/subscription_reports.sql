-- uses: level_events, subscription_settings
SELECT subscription_id, date_start, date_end, level,
       row_number() OVER (PARTITION BY subscription_id, level
                          ORDER BY count(failure) / count(run) DESC, count(run) DESC,
                                   name, host, client_id, signature)::INT AS rank,
       name, host, client_id, signature, count(run) AS count_runs, count(failure) / count(run) AS failure_rate
FROM level_events
JOIN (SELECT * FROM subscription_settings, (SELECT DISTINCT client FROM level_events)
      WHERE try(regexp_matches(client, pattern))) USING (client)
WHERE ts BETWEEN date_start AND date_end
GROUP BY subscription_id, date_start, date_end, level, name, host, client_id, signature
HAVING count(run) >= 10
QUALIFY rank <= 30
