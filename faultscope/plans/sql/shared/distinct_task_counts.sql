-- The exact numbers of tasks that ran and failed per client and month, and in all months.
-- uses: runs_and_failures
SELECT client_id, coalesce(yearmo, 'all') AS months, count(DISTINCT task_id) FILTER (run = 1) AS tasks_run,
       count(DISTINCT task_id) FILTER (failure = 1) AS tasks_failed
FROM runs_and_failures
WHERE ts IS NOT NULL
GROUP BY client_id, ROLLUP (yearmo)
