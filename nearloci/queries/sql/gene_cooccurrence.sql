-- uses: cluster_members
WITH members AS (SELECT *, count(*) OVER (PARTITION BY gene_name) AS n FROM cluster_members)
SELECT a.gene_name AS gene_a, b.gene_name AS gene_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(*) FROM clusters_with_genes) / (a.n * b.n) AS lift
FROM members a JOIN members b USING (genome, scaffold, cluster_id)
WHERE a.gene_name < b.gene_name
GROUP BY a.gene_name, b.gene_name, a.n, b.n
