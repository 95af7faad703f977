-- uses: runs_and_failures
WITH per_task AS (
    SELECT task_id, name, host, client_id, count(run) AS runs, count(failure) AS failures
    FROM runs_and_failures GROUP BY ALL
), traits AS (
    SELECT task_id, unnest(['name=' || name, 'host=' || host, 'client_id=' || client_id, '']) AS trait FROM per_task
    UNION
    SELECT task_id, 'p.' || name || '=' || value FROM task_parameters WHERE name <> 'pipeline_signature'
)
SELECT a.trait AS trait_1, b.trait AS trait_2, c.trait AS trait_3, sum(runs)::BIGINT AS count_runs,
       sum(failures) / sum(runs) AS failure_rate
FROM per_task
JOIN traits a USING (task_id)
JOIN traits b USING (task_id)
JOIN traits c USING (task_id)
WHERE a.trait <> '' AND (b.trait = '' AND c.trait = '' OR b.trait > a.trait AND (c.trait = '' OR c.trait > b.trait))
GROUP BY a.trait, b.trait, c.trait
HAVING sum(runs) >= 10 AND sum(runs) * 1000 >= (SELECT sum(runs) FROM per_task)
   AND sum(failures) * (SELECT sum(runs) FROM per_task) >= 2 * sum(runs) * (SELECT sum(failures) FROM per_task)
