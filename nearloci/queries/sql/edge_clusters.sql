-- uses: orf_index, clusters_with_genes
SELECT *, CASE WHEN n_before = 0 AND n_after = 0 THEN 'both' WHEN n_before = 0 THEN 'left'
               WHEN n_after = 0 THEN 'right' ELSE 'none' END AS open_side
FROM (
    SELECT genome, scaffold, cluster_id,
           count(*) FILTER (protein_id < first_id) AS n_before, count(*) FILTER (protein_id > last_id) AS n_after
    FROM clusters_with_genes LEFT JOIN orf_index USING (genome, scaffold)
    GROUP BY genome, scaffold, cluster_id
)
