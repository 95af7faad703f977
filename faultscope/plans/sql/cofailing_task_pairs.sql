-- uses: history
WITH failing AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS executions
    FROM (SELECT DISTINCT signature, name FROM history WHERE event_name = 'FAILED')
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS together, a.executions AS signatures_a,
       b.executions AS signatures_b,
       count(*) * (SELECT count(DISTINCT signature) FROM failing) / (a.executions * b.executions) AS lift
FROM failing a
JOIN failing b ON a.signature = b.signature AND a.name < b.name
GROUP BY a.name, b.name, a.executions, b.executions
HAVING count(*) >= 2
