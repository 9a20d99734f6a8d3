-- uses: clusters_with_genes
SELECT genome, scaffold, first_id, last_id, n_hits, n_orfs FROM clusters_with_genes
