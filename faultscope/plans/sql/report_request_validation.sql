-- uses: checked_requests
SELECT r.request_id, r.status, v.first_day AS date_start, v.last_day AS date_end,
       string_split(v.prefixes, '~') AS client_patterns, string_split(v.cc_list, '~') AS recipient_list, v.title
FROM checked_requests r
LEFT JOIN checked_requests v ON v.request_id = r.request_id AND v.status = 'ok'
