SELECT genome,
       regexp_extract(protein, '(?s)^(.+)_[0-9]+$', 1) AS scaffold,
       TRY_CAST(regexp_extract(protein, '_([0-9]+)$', 1) AS BIGINT) AS protein_id,
       protein
FROM orfs
WHERE regexp_full_match(protein, '(?s).+_[0-9]{1,18}')
