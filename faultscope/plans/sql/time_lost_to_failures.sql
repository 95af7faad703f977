-- uses: attempts, signatures
WITH days AS (
    SELECT *, unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY)) AS day_start
    FROM attempts JOIN signatures USING (task_id)
    WHERE ended_at IS NOT NULL
), parts AS (
    SELECT *, epoch_us(least(ended_at, day_start + INTERVAL 1 DAY))
                  - epoch_us(greatest(started_at, day_start)) AS micros
    FROM days
)
SELECT client_id, day_start::DATE AS day, sum(micros) / 1e6 AS run_seconds,
       coalesce(sum(micros) FILTER (outcome = 'FAILED'), 0) / 1e6 AS lost_seconds
FROM parts
GROUP BY ALL
HAVING sum(micros) > 0
