SELECT hmm_name AS query_name, gene AS gene_name, color
FROM profile_metadata
WHERE hmm_name IN (SELECT query_name FROM raw_hits)
