-- uses: neighbor_distances
SELECT * EXCLUDE (row_no, upstream_dist) FROM neighbor_distances
