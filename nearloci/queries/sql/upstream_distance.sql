-- uses: neighbor_distances
SELECT * EXCLUDE (row_no, downstream_dist) FROM neighbor_distances
