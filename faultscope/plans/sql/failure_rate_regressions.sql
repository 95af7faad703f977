-- uses: runs_and_failures
WITH monthly AS (
    SELECT name, yearmo, date_trunc('month', ts) AS month, count(run) AS runs, count(failure) AS failures,
           count(failure) / count(run) AS rate
    FROM runs_and_failures
    GROUP BY ALL
    HAVING count(run) >= 10
)
SELECT m.name, m.yearmo, m.runs AS count_runs, m.rate AS failure_rate, p.runs AS previous_runs, p.rate AS previous_rate,
       (m.rate - p.rate) / sqrt((m.failures + p.failures) / (m.runs + p.runs) * (1 / m.runs + 1 / p.runs)) AS score
FROM monthly m
JOIN monthly p ON p.name = m.name AND p.month + INTERVAL 1 MONTH = m.month
WHERE m.rate > p.rate
