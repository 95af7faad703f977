-- uses: history
WITH ranked AS (
    SELECT client_id, row_number() OVER worst_first::INT AS rank, name, count(*) AS count_failed,
           sum(count(*)) OVER worst_first AS so_far, sum(count(*)) OVER (PARTITION BY client_id) AS total
    FROM history
    WHERE event_name = 'FAILED'
    GROUP BY client_id, name
    WINDOW worst_first AS (PARTITION BY client_id ORDER BY count(*) DESC, name)
)
SELECT client_id, rank, name, count_failed, so_far / total AS cumulative_share
FROM ranked
WHERE 5 * (so_far - count_failed) < 4 * total
