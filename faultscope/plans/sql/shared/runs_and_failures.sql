-- The RUNNING and FAILED events of the history; count(run) and count(failure) tally them.
-- uses: history
SELECT *, CASE event_name WHEN 'RUNNING' THEN 1 END AS run, CASE event_name WHEN 'FAILED' THEN 1 END AS failure
FROM history
WHERE event_name IN ('RUNNING', 'FAILED')
