-- uses: attempts
SELECT name, count(*) AS tasks, sum(tries)::BIGINT AS attempts, count(*) FILTER (first_done = 1) AS first_try,
       count(*) FILTER (first_done > 1) AS after_retry, count(*) FILTER (first_done IS NULL) AS never_done,
       avg(first_done) AS mean_attempts_to_done
FROM (SELECT task_id, count(*) AS tries, min(attempt) FILTER (outcome = 'DONE') AS first_done
      FROM attempts GROUP BY task_id) a
JOIN tasks ON id = a.task_id
WHERE name IS NOT NULL
GROUP BY name
