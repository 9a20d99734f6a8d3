-- uses: protein_families, cluster_gap_genes, cluster_members
WITH inside AS (SELECT * FROM protein_families JOIN cluster_gap_genes USING (genome, protein)), companions AS (
    SELECT family_genome, family_protein, gene_name AS companion_gene
    FROM inside JOIN cluster_members USING (genome, scaffold, cluster_id)
    GROUP BY family_genome, family_protein, gene_name
    QUALIFY 1 = row_number() OVER (PARTITION BY family_genome, family_protein
                                   ORDER BY count(DISTINCT (genome, scaffold, cluster_id)) DESC, gene_name)
)
SELECT family_genome, family_protein, family_size, count(*) AS n_inside,
       count(DISTINCT (genome, scaffold, cluster_id)) AS n_clusters, count(DISTINCT genome) AS n_genomes, companion_gene
FROM inside LEFT JOIN companions USING (family_genome, family_protein)
GROUP BY ALL
HAVING n_clusters >= 2
