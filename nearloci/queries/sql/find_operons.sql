-- uses: annotate_hits
WITH annotated AS (SELECT * FROM annotate_hits)
SELECT * FROM (${summary_of_annotated})
