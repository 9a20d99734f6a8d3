SELECT h.genome,
       regexp_extract(o.protein, '(?s)^(.+)_[0-9]+$', 1) AS scaffold,
       TRY_CAST(regexp_extract(o.protein, '_([0-9]+)$', 1) AS BIGINT) AS protein_id,
       o.protein, o.start_pos, o.end_pos, o.strand, h.query_name, m.gene AS gene_name,
       h.full_evalue, h.full_score, h.dom_evalue, h.dom_score, m.color
FROM raw_hits h
JOIN orfs o ON o.genome = h.genome AND o.protein = h.target_name
JOIN profile_metadata m ON m.hmm_name = h.query_name
WHERE regexp_full_match(h.target_name, '(?s).+_[0-9]{1,18}')
