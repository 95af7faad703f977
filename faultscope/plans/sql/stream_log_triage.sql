-- uses: site_triage
SELECT * FROM site_triage
