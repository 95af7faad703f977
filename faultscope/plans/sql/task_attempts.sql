-- uses: attempts
SELECT * FROM attempts
