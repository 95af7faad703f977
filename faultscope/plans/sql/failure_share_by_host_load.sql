-- uses: attempts
WITH hosted AS (
    SELECT host, a.* FROM attempts a JOIN tasks ON id = a.task_id WHERE host IS NOT NULL AND ended_at IS NOT NULL
), loads AS (
    SELECT a.host, a.outcome, count(b.event_id) AS others
    FROM hosted a
    LEFT JOIN hosted b
           ON b.host = a.host AND b.event_id <> a.event_id
          AND b.started_at <= a.started_at AND b.ended_at > a.started_at
    GROUP BY a.host, a.event_id, a.outcome
)
SELECT host, CASE WHEN others = 0 THEN 0 ELSE pow(2, floor(log2(others))) END::BIGINT AS load_band,
       count(*) AS attempts, max(others) AS peak_load, avg((outcome = 'FAILED')::INT) AS failure_share
FROM loads
GROUP BY ALL
