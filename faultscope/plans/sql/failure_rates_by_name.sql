-- uses: five_level_report
SELECT rank, name, count_runs, failure_rate FROM five_level_report WHERE level = 'name'
