-- uses: clusters_with_genes
SELECT genome, scaffold, cluster_id, unnest(gene_set) AS gene_name FROM clusters_with_genes
