-- Each one-off request with its parsed dates, its pattern, its title and its status.
WITH parsed AS (
    SELECT *, replace(coalesce(prefixes, ''), '~', '|') AS pattern,
           CASE WHEN regexp_full_match(date_start, '\d{4}-\d\d-\d\d')
                THEN try_cast(date_start AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(date_end, '\d{4}-\d\d-\d\d')
                THEN try_cast(date_end AS DATE) END AS last_day
    FROM report_requests
)
SELECT *,
       concat_ws(' ', 'Failure report', 'from ' || first_day, 'thru ' || last_day,
                 'for [''' || replace(prefixes, '~', ''', ''') || ''']') AS title,
       CASE WHEN date_start <> '' AND first_day IS NULL THEN 'bad_start'
            WHEN date_end <> '' AND last_day IS NULL THEN 'bad_end'
            WHEN try(regexp_matches('', pattern)) IS NULL THEN 'bad_prefixes'
            ELSE 'ok' END AS status
FROM parsed
