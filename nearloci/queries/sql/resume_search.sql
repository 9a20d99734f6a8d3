-- uses: pending_genomes, search_genomes
SELECT genome, 'searched' AS outcome,
       (SELECT count(*) FROM predict_genes t WHERE t.genome = p.genome) AS n_orfs,
       (SELECT count(*) FROM predicted_hits t WHERE t.genome = p.genome) AS n_hits,
       (SELECT count(*) FROM search_genomes t WHERE t.genome = p.genome) AS n_kept
FROM pending_genomes p
UNION ALL
SELECT DISTINCT genome, 'skipped', NULL, NULL, NULL FROM genome_records ANTI JOIN pending_genomes USING (genome)
