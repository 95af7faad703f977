-- uses: five_level_report
SELECT * FROM five_level_report
