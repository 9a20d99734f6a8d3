-- uses: gene_cooccurrence
WITH nodes AS (SELECT DISTINCT gene_name AS node FROM cluster_members), links AS (
    SELECT unnest([gene_a, gene_b]) AS a, unnest([gene_b, gene_a]) AS b
    FROM gene_cooccurrence
    WHERE n_both >= 2 AND jaccard >= 0.4
)
SELECT node AS gene_name, component AS module_label, count(*) OVER (PARTITION BY component) AS module_size,
       (SELECT count(*) FROM links WHERE a = node) AS n_links
FROM (${components_of_links})
