-- uses: hits_by_operon
WITH annotated AS (SELECT * FROM hits_by_operon)
SELECT unnest(genome), * EXCLUDE (genome) FROM (${summary_of_annotated})
