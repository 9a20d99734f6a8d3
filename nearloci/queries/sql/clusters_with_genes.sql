-- uses: assign_clusters
WITH spans AS (
    SELECT genome, scaffold, cluster_id, min(protein_id) AS first_id, max(protein_id) AS last_id,
           min(start_pos) AS start_pos, max(end_pos) AS end_pos,
           count(*) AS n_hits, count(DISTINCT protein_id) AS n_orfs
    FROM assign_clusters
    GROUP BY genome, scaffold, cluster_id
), lists AS (
    SELECT genome, scaffold, cluster_id, list(gene_name ORDER BY protein_id, gene_name) AS names
    FROM (SELECT DISTINCT genome, scaffold, cluster_id, protein_id, gene_name FROM assign_clusters)
    WHERE gene_name IS NOT NULL
    GROUP BY genome, scaffold, cluster_id
)
SELECT spans.*, coalesce(names, []) AS gene_list, list_sort(list_distinct(coalesce(names, []))) AS gene_set
FROM spans LEFT JOIN lists USING (genome, scaffold, cluster_id)
WHERE n_orfs >= 2
