-- uses: five_level_report
SELECT rank, host, client_id, count_runs, failure_rate FROM five_level_report WHERE level = 'host_client_id'
