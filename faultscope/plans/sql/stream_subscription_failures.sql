-- uses: history, subscription_settings
SELECT DISTINCT subscription_id, event_id, ts, client_id, name, host
FROM history
JOIN (SELECT * FROM subscription_settings, (SELECT DISTINCT client_id FROM history)
      WHERE try(regexp_matches(client_id, pattern))) USING (client_id)
WHERE event_name = 'FAILED'
