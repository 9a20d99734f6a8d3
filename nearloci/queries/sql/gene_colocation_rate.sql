-- uses: annotate_hits
WITH genes AS (SELECT DISTINCT genome, scaffold, protein_id, gene_name FROM annotate_hits)
SELECT a.gene_name AS gene_a, b.gene_name AS gene_b, count(DISTINCT genome) AS n_genomes,
       count(DISTINCT genome) FILTER (a.scaffold = b.scaffold) AS n_same_scaffold,
       count(DISTINCT genome) FILTER (a.scaffold = b.scaffold AND abs(a.protein_id - b.protein_id) <= 20) AS n_close,
       n_close / n_genomes AS close_share
FROM genes a JOIN genes b USING (genome)
WHERE a.gene_name < b.gene_name
GROUP BY a.gene_name, b.gene_name
