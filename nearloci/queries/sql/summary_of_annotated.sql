-- The rows of a table "annotated" that lie within 20 genes of another.
SELECT * EXCLUDE (row_no)
       REPLACE (coalesce(upstream_dist, 21) AS upstream_dist, coalesce(downstream_dist, 21) AS downstream_dist)
FROM (${distances_of_annotated})
WHERE upstream_dist <= 20 OR downstream_dist <= 20
