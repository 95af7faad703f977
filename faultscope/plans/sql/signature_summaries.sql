-- uses: history
WITH timed AS (
    SELECT *, event_name = 'FAILED' AS failed,
           row_number() OVER (PARTITION BY task_id, event_name IN ('DONE', 'FAILED')
                              ORDER BY ts DESC, event_id DESC) AS age
    FROM history
    WHERE ts IS NOT NULL
)
SELECT signature, count(DISTINCT task_id) AS tasks, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) FILTER (failed) AS count_failed, first(name ORDER BY ts, event_id) FILTER (failed) AS first_failed_name,
       min(ts) FILTER (failed) AS first_failed_at, count(*) FILTER (failed AND age = 1) AS unresolved_tasks
FROM timed
GROUP BY signature
