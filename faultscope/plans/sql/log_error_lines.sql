-- uses: built_in_errors
SELECT * FROM built_in_errors
