-- uses: clusters_with_genes
SELECT * EXCLUDE (gene_list, gene_set), coalesce(array_to_string(gene_list, ','), '') AS gene_order
FROM clusters_with_genes
