-- uses: history, subscription_settings
WITH members AS (
    SELECT *, list_bool_or([starts_with(client_id, piece) FOR piece IN pieces]) AS is_prefix
    FROM subscription_settings, (SELECT DISTINCT client_id FROM history)
    WHERE try(regexp_matches(client_id, pattern))
)
SELECT subscription_id, client_id, is_prefix, count(*) FILTER (ts <= date_end) AS reported_events,
       count(*) FILTER (ts > date_end) AS cut_off_events
FROM history
JOIN members USING (client_id)
WHERE ts::DATE BETWEEN date_start AND date_end
GROUP BY subscription_id, client_id, is_prefix
