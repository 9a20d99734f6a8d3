-- uses: annotate_hits
WITH annotated AS (SELECT * FROM annotate_hits)
SELECT * EXCLUDE (upstream_dist, downstream_dist) FROM (${distances_of_annotated})
