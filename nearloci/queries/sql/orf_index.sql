SELECT *, row_number() OVER (ORDER BY genome, scaffold, protein_id) AS row_no
FROM (
    SELECT genome,
           regexp_extract(protein, '(?s)^(.+)_[0-9]+$', 1) AS scaffold,
           TRY_CAST(regexp_extract(protein, '_([0-9]+)$', 1) AS BIGINT) AS protein_id,
           protein, start_pos, end_pos, strand
    FROM orfs
    WHERE regexp_full_match(protein, '(?s).+_[0-9]{1,18}') AND start_pos BETWEEN 1 AND end_pos AND strand IN (1, -1)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY genome, scaffold, protein_id ORDER BY start_pos, end_pos, strand, protein)
)
