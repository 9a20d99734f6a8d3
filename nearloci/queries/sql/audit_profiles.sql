-- uses: profile_library_scan
SELECT name AS query_name,
       EXISTS (SELECT 1 FROM profile_library_scan l WHERE l.query_name = name) AS in_library,
       EXISTS (SELECT 1 FROM cutoffs c WHERE c.query_name = name AND min_score IS NOT NULL) AS has_cutoff,
       (SELECT count(*) FROM profile_metadata WHERE hmm_name = name) AS n_metadata_rows,
       (SELECT count(DISTINCT gene) FROM profile_metadata WHERE hmm_name = name) AS n_genes,
       (SELECT count(*) FROM raw_hits h WHERE h.query_name = name) AS n_hits,
       (SELECT count(DISTINCT genome) FROM raw_hits h WHERE h.query_name = name) AS n_genomes
FROM (SELECT query_name AS name FROM profile_library_scan UNION SELECT hmm_name FROM profile_metadata
      UNION SELECT query_name FROM cutoffs UNION SELECT query_name FROM raw_hits)
WHERE name IS NOT NULL
