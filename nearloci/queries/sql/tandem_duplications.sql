-- uses: annotate_hits
SELECT genome, scaffold, gene_name, min(protein_id) AS first_id, max(protein_id) AS last_id,
       count(DISTINCT protein_id) AS n_copies
FROM (
    SELECT *, protein_id - dense_rank() OVER (PARTITION BY genome, scaffold, gene_name ORDER BY protein_id) AS run
    FROM annotate_hits
    WHERE gene_name IS NOT NULL
)
GROUP BY genome, scaffold, gene_name, run
HAVING n_copies >= 2
