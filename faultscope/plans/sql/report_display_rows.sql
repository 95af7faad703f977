-- uses: five_level_report
SELECT list_position(['name', 'host', 'host_client_id', 'client_id', 'pipeline_signature'], level)::INT AS section,
       level, 'Top failure rates for "' || level || '":' AS heading, rank,
       [key FOR key IN [name, host, client_id, signature] IF key IS NOT NULL] AS group_keys,
       count_runs, format('{:,.2f}%', failure_rate * 100) AS failure_percent
FROM five_level_report
