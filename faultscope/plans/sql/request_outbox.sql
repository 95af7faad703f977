-- uses: level_events, checked_requests
WITH ranked_groups AS (
    SELECT request_id, level
    FROM level_events
    JOIN (SELECT * FROM checked_requests, (SELECT DISTINCT client FROM level_events)
          WHERE try(regexp_matches(client, pattern))) USING (client)
    WHERE (first_day IS NULL OR ts >= first_day) AND (last_day IS NULL OR ts <= last_day)
    GROUP BY request_id, level, name, host, client_id, signature
    HAVING count(run) >= 10
    QUALIFY row_number() OVER (PARTITION BY request_id, level) <= 30
)
SELECT request_id, replace(cc_list, '~', ',') AS to_addresses, title AS subject,
       (SELECT count(*) FROM ranked_groups g WHERE g.request_id = r.request_id)::INT AS ranking_rows
FROM checked_requests r
WHERE status = 'ok' AND cc_list IS NOT NULL
