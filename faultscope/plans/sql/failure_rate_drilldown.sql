-- uses: runs_and_failures
SELECT (3 - bit_count(grouping(client_id, host, name)))::INT AS depth, client_id, host, name,
       count(run) AS count_runs, count(failure) AS count_failed, count(failure) / nullif(count(run), 0) AS failure_rate
FROM runs_and_failures
GROUP BY ROLLUP (client_id, host, name)
