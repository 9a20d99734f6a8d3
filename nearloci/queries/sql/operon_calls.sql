-- uses: operon_chains, operon_genes
SELECT genome, operon_name, len(expected) AS n_expected, count(DISTINCT gene_name) AS n_found,
       max(in_chain) AS n_best_chain,
       CASE len(expected) WHEN max(in_chain) THEN 'intact' WHEN max(on_scaffold) THEN 'scattered'
            WHEN count(DISTINCT gene_name) THEN 'split' ELSE 'partial' END AS verdict
FROM (
    SELECT *, count(DISTINCT gene_name) OVER (PARTITION BY operon_name, genome, scaffold, cluster_id) AS in_chain,
           count(DISTINCT gene_name) OVER (PARTITION BY operon_name, genome, scaffold) AS on_scaffold
    FROM operon_chains
) JOIN operon_genes USING (operon_name)
GROUP BY genome, operon_name, expected
