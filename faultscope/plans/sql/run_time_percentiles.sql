-- uses: attempts
SELECT name, outcome, count(*) AS attempts, avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS p50_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds, max(seconds) AS max_seconds
FROM attempts a
JOIN tasks ON id = a.task_id
WHERE name IS NOT NULL AND ended_at IS NOT NULL
GROUP BY name, outcome
