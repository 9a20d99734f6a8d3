-- uses: orf_index, best_hit_per_orf
WITH genes AS (
    SELECT o.*, gene_name FROM orf_index o JOIN best_hit_per_orf USING (genome, protein) WHERE gene_name IS NOT NULL
)
SELECT CASE a.strand + b.strand WHEN 2 THEN a.gene_name WHEN -2 THEN b.gene_name
            ELSE least(a.gene_name, b.gene_name) END AS gene_a,
       CASE a.strand + b.strand WHEN 2 THEN b.gene_name WHEN -2 THEN a.gene_name
            ELSE greatest(a.gene_name, b.gene_name) END AS gene_b,
       CASE WHEN a.strand = b.strand THEN 'tandem' WHEN a.strand = 1 THEN 'convergent'
            ELSE 'divergent' END AS orientation,
       count(*) AS n_pairs, count(DISTINCT a.genome) AS n_genomes, avg(b.start_pos - a.end_pos - 1) AS mean_gap
FROM genes a JOIN genes b ON a.genome = b.genome AND a.scaffold = b.scaffold AND a.protein_id + 1 = b.protein_id
GROUP BY ALL
