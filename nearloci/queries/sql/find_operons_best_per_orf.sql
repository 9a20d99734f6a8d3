-- uses: best_hit_per_orf
WITH annotated AS (SELECT * FROM best_hit_per_orf)
SELECT * FROM (${summary_of_annotated})
