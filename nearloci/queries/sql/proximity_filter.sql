-- uses: kept_hits
SELECT * EXCLUDE (row_no) FROM kept_hits
