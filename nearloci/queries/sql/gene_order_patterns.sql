-- uses: clusters_with_genes
SELECT least(array_to_string(gene_list, ','), array_to_string(list_reverse(gene_list), ',')) AS gene_pattern,
       count(*) AS n_clusters, count(DISTINCT genome) AS n_genomes,
       rank() OVER (ORDER BY count(DISTINCT genome) DESC) AS pattern_rank
FROM clusters_with_genes
WHERE len(gene_list) > 0
GROUP BY gene_pattern
