-- uses: resolved_hits
WITH raw_hits AS (SELECT * FROM resolved_hits)
SELECT * FROM (${find_operons})
