-- uses: orf_index
WITH marked AS (
    SELECT *, (strand = lag(strand) OVER along AND protein_id = lag(protein_id) OVER along + 1
               AND start_pos - lag(end_pos) OVER along - 1 <= 150) IS NOT TRUE AS opens
    FROM orf_index
    WINDOW along AS (PARTITION BY genome, scaffold ORDER BY protein_id)
)
SELECT genome, scaffold, min(protein_id) AS first_id, max(protein_id) AS last_id, strand, count(*) AS n_orfs,
       min(start_pos) AS start_pos, max(end_pos) AS end_pos
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY row_no) AS run FROM marked)
GROUP BY genome, scaffold, strand, run
HAVING count(*) >= 2
