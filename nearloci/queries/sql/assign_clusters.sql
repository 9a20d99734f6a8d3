-- uses: annotate_hits
WITH annotated AS (SELECT * FROM annotate_hits)
SELECT * EXCLUDE (row_no) FROM (${chains_of_annotated})
