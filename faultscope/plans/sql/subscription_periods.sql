-- uses: subscription_settings
SELECT subscription_id, date_start, date_end, string_split(prefixes, '~') AS client_patterns,
       string_split(recipients, '~') AS recipient_list
FROM subscription_settings
