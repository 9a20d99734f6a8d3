-- uses: orf_index, annotate_hits
WITH marked AS (
    SELECT *, (start_pos - max(end_pos) OVER earlier - 1 <= 5000) IS NOT TRUE AS opens
    FROM orf_index SEMI JOIN annotate_hits USING (genome, scaffold, protein_id)
    WINDOW earlier AS (
        PARTITION BY genome, scaffold ORDER BY start_pos, protein_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT genome, scaffold, min(start_pos) AS start_pos, max(end_pos) AS end_pos, count(*) AS n_orfs,
       min(protein_id) AS first_id, max(protein_id) AS last_id
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY genome, scaffold, start_pos, protein_id) AS run FROM marked)
GROUP BY genome, scaffold, run
HAVING count(*) >= 2
