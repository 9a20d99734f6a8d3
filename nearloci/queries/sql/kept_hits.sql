-- uses: neighbor_distances
SELECT * FROM neighbor_distances WHERE upstream_dist <= 20 OR downstream_dist <= 20
