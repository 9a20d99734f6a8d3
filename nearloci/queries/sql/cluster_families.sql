-- uses: clusters_with_genes
WITH nodes AS (SELECT DISTINCT gene_set AS node FROM clusters_with_genes WHERE len(gene_set) >= 3),
names AS (SELECT node, unnest(node) AS gene FROM nodes),
links AS (
    SELECT x.node AS a, y.node AS b
    FROM names x JOIN names y USING (gene)
    GROUP BY x.node, y.node
    HAVING 5 * count(*) >= 4 * (len(x.node) + len(y.node) - count(*))
)
SELECT genome, scaffold, cluster_id, min(array_to_string(gene_set, ',')) OVER family AS family_label,
       count(*) OVER family AS family_size
FROM clusters_with_genes JOIN (${components_of_links}) ON node = gene_set
WINDOW family AS (PARTITION BY component)
