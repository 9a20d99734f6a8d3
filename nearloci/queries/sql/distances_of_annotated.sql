-- The rows of a table "annotated", numbered in genomic order and with their gaps to both neighbours.
SELECT *,
       protein_id - lag(protein_id) OVER along AS upstream_dist,
       lead(protein_id) OVER along - protein_id AS downstream_dist
FROM (
    SELECT row_number() OVER (
               ORDER BY genome, scaffold, protein_id, query_name, gene_name NULLS FIRST, protein,
                        start_pos NULLS FIRST, end_pos NULLS FIRST, strand NULLS FIRST,
                        full_evalue NULLS FIRST, full_score NULLS FIRST,
                        dom_evalue NULLS FIRST, dom_score NULLS FIRST, color NULLS FIRST
           ) AS row_no, *
    FROM annotated
)
WINDOW along AS (PARTITION BY genome, scaffold ORDER BY row_no)
