WITH spells AS (
    SELECT name, e.*, count(*) FILTER (event_name = 'DONE') OVER (
               PARTITION BY name ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell
    FROM (SELECT DISTINCT * FROM task_events) e JOIN tasks ON id = e.task_id
    WHERE event_name IN ('DONE', 'FAILED') AND ts IS NOT NULL AND name IS NOT NULL
)
SELECT f.name, first(f.event_id ORDER BY f.ts, f.event_id) AS first_event_id, min(f.ts) AS started_at,
       max(f.ts) AS last_failed_at, count(*) AS failures, count(DISTINCT f.task_id) AS tasks, min(d.ts) AS recovered_at
FROM spells f
LEFT JOIN spells d ON d.name = f.name AND d.spell = f.spell AND d.event_name = 'DONE'
WHERE f.event_name = 'FAILED'
GROUP BY f.name, f.spell
HAVING count(*) >= 3
