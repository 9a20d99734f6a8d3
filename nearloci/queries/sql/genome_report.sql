-- uses: find_operons, clusters_with_genes
SELECT genome,
       (SELECT count(DISTINCT protein) FROM orfs t WHERE t.genome = g.genome) AS n_proteins,
       (SELECT count(*) FROM raw_hits t WHERE t.genome = g.genome) AS n_raw_hits,
       (SELECT count(*) FROM annotate_hits t WHERE t.genome = g.genome) AS n_annotated,
       (SELECT count(*) FROM find_operons t WHERE t.genome = g.genome) AS n_kept,
       (SELECT count(DISTINCT scaffold) FROM find_operons t WHERE t.genome = g.genome) AS n_scaffolds,
       (SELECT count(*) FROM clusters_with_genes t WHERE t.genome = g.genome) AS n_clusters
FROM (SELECT genome FROM orfs UNION SELECT genome FROM raw_hits) g
