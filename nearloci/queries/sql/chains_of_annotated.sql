-- The rows of a table "annotated", each with the number of its chain.
SELECT * EXCLUDE (upstream_dist, downstream_dist),
       count(*) FILTER (coalesce(upstream_dist, 21) > 20) OVER (PARTITION BY genome, scaffold ORDER BY row_no)
           AS cluster_id
FROM (${distances_of_annotated})
