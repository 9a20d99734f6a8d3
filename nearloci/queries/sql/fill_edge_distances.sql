-- uses: neighbor_distances
SELECT * EXCLUDE (row_no)
       REPLACE (coalesce(upstream_dist, 21) AS upstream_dist, coalesce(downstream_dist, 21) AS downstream_dist)
FROM neighbor_distances
