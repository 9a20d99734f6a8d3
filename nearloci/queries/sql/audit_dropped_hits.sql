-- uses: project_hits, find_operons
SELECT *, CASE WHEN NOT regexp_full_match(protein, '(?s).+_[0-9]{1,18}') THEN 'bad_name'
               WHEN NOT EXISTS (SELECT 1 FROM orfs o WHERE o.genome = h.genome AND o.protein = h.protein) THEN 'no_orf'
               WHEN NOT EXISTS (SELECT 1 FROM profile_metadata WHERE hmm_name = query_name) THEN 'no_metadata'
               ELSE 'isolated' END AS reason
FROM (SELECT genome, protein, query_name, count(*) AS n_rows FROM project_hits GROUP BY ALL) h
ANTI JOIN find_operons USING (genome, protein, query_name)
