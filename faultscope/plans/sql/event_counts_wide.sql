-- uses: history
SELECT signature, count(*) FILTER (event_name = 'PENDING') AS pending,
       count(*) FILTER (event_name = 'RUNNING') AS running, count(*) FILTER (event_name = 'DONE') AS done,
       count(*) FILTER (event_name = 'FAILED') AS failed, count(*) FILTER (event_name = 'DISABLED') AS disabled,
       count(*) - pending - running - done - failed - disabled AS other,
       failed / nullif(running, 0) AS failure_rate
FROM history
WHERE event_name IS NOT NULL
GROUP BY signature
