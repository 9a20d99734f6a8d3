-- uses: predict_genes
WITH proteins AS (SELECT * FROM predict_genes)
SELECT genome, protein AS target_name, query_name, NULL::DOUBLE AS full_evalue, full_score,
       NULL::DOUBLE AS dom_evalue, full_score AS dom_score
FROM (${hits_above_cutoffs})
