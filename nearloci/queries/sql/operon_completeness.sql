-- uses: operon_chains, operon_genes
SELECT operon_name, genome, scaffold, first_id, last_id, len(found) AS n_found, len(expected) AS n_expected,
       len(found) / len(expected) AS completeness,
       coalesce(array_to_string([gene FOR gene IN expected IF gene NOT IN found], ','), '') AS missing_genes
FROM (
    SELECT operon_name, genome, scaffold, min(protein_id) AS first_id, max(protein_id) AS last_id,
           list(DISTINCT gene_name) AS found
    FROM operon_chains
    GROUP BY operon_name, genome, scaffold, cluster_id
) JOIN operon_genes USING (operon_name)
WHERE first_id < last_id
