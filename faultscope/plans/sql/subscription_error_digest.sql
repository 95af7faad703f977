-- uses: log_lines, subscription_settings
WITH failing AS (
    SELECT string_split(file_path, '/')[3] AS client_id, arg_min(stamp, pos) FILTER (stamp IS NOT NULL) AS started_at,
           arg_min(template, pos) FILTER (is_error) AS template
    FROM log_lines WHERE source = 'script' GROUP BY file_path HAVING bool_or(is_error)
)
SELECT subscription_id, row_number() OVER (PARTITION BY subscription_id ORDER BY count(*) DESC, template)::INT AS rank,
       template, count(*) AS logs
FROM failing, subscription_settings
WHERE started_at BETWEEN date_start AND date_end AND try(regexp_matches(client_id, pattern))
GROUP BY subscription_id, template
QUALIFY rank <= 10
