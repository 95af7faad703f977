-- Each subscription with its period, its pattern and the pieces of that.
SELECT *, (date_trunc('month', as_of) - INTERVAL 3 MONTH)::DATE AS date_start,
       (date_trunc('month', as_of) - INTERVAL 1 DAY)::DATE AS date_end,
       replace(coalesce(prefixes, ''), '~', '|') AS pattern,
       string_split(coalesce(prefixes, ''), '~') AS pieces
FROM subscriptions
