-- uses: genomic_order
SELECT * EXCLUDE (row_no) FROM genomic_order
QUALIFY 1 = row_number() OVER (
    PARTITION BY genome, query_name ORDER BY nullif(full_score, 'NaN') DESC NULLS LAST, row_no)
