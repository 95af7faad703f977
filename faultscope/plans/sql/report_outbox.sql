-- uses: level_events, subscription_settings
WITH ranked_groups AS (
    SELECT subscription_id, level
    FROM level_events
    JOIN (SELECT * FROM subscription_settings, (SELECT DISTINCT client FROM level_events)
          WHERE try(regexp_matches(client, pattern))) USING (client)
    WHERE ts BETWEEN date_start AND date_end
    GROUP BY subscription_id, level, name, host, client_id, signature
    HAVING count(run) >= 10
    QUALIFY row_number() OVER (PARTITION BY subscription_id, level) <= 30
)
SELECT subscription_id, replace(recipients, '~', ',') AS to_addresses,
       concat('Failure report from ', date_start, ' thru ', date_end,
              ' for [''' || replace(prefixes, '~', ''', ''') || ''']') AS subject,
       (SELECT count(*) FROM ranked_groups g WHERE g.subscription_id = s.subscription_id)::INT AS ranking_rows
FROM subscription_settings s
WHERE recipients IS NOT NULL
