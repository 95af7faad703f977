WITH arrivals AS (
    SELECT event_name,
           epoch_us(max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - epoch_us(ts) AS micros
    FROM (SELECT DISTINCT * FROM task_events WHERE ts IS NOT NULL)
)
SELECT wait_seconds, count(micros) AS late_events, count(*) FILTER (event_name = 'FAILED') AS late_failures,
       count(micros) / (SELECT nullif(count(*), 0) FROM arrivals) AS late_share
FROM (SELECT unnest([0, 60, 3600, 86400, 604800]) AS wait_seconds)
LEFT JOIN arrivals ON micros > wait_seconds::BIGINT * 1000000
GROUP BY wait_seconds
