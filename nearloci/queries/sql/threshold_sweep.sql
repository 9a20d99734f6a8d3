-- uses: neighbor_distances
WITH thresholds AS (SELECT unnest([0, 1, 2, 3, 5, 10, 20, 50]) AS threshold), chained AS (
    SELECT *, count(*) FILTER (upstream_dist IS NULL OR upstream_dist > threshold)
                  OVER (PARTITION BY threshold, genome, scaffold ORDER BY row_no) AS cluster_id
    FROM (SELECT *, unnest((SELECT list(threshold) FROM thresholds)) AS threshold FROM neighbor_distances)
), sized AS (
    SELECT threshold, genome, count(DISTINCT protein_id) AS n_orfs,
           count(*) FILTER (upstream_dist <= threshold OR downstream_dist <= threshold) AS n_near
    FROM chained
    GROUP BY threshold, genome, scaffold, cluster_id
)
SELECT threshold, coalesce(sum(n_near), 0)::BIGINT AS n_kept,
       count(*) FILTER (n_orfs >= 2) AS n_clusters,
       count(DISTINCT genome) FILTER (n_orfs >= 2) AS n_genomes,
       coalesce(max(n_orfs) FILTER (n_orfs >= 2), 0) AS max_orfs
FROM thresholds LEFT JOIN sized USING (threshold)
GROUP BY threshold
