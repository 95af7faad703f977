-- uses: history
SELECT host, client_id, event_name, count(*) AS events
FROM history
WHERE host IS NOT NULL AND event_name IS NOT NULL
GROUP BY ALL
