-- uses: runs_and_failures
WITH in_periods AS (
    SELECT *, (date_trunc('month', ts) + to_months(unnest([1, 2, 3])))::DATE AS as_of FROM runs_and_failures
), ranked AS (
    SELECT as_of,
           row_number() OVER (PARTITION BY as_of ORDER BY count(failure) / count(run) DESC, count(run) DESC, name)::INT
               AS rank,
           name, count(run) AS count_runs, count(failure) / count(run) AS failure_rate
    FROM in_periods
    WHERE ts <= as_of - 1
    GROUP BY as_of, name
    HAVING count(run) >= 10
    QUALIFY rank <= 30
)
SELECT r.*, p.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.name = r.name AND p.as_of + INTERVAL 1 MONTH = r.as_of
