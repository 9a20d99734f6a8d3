-- uses: predicted_hits
WITH raw_hits AS (SELECT * FROM predicted_hits), orfs AS (SELECT * FROM predict_genes), kept AS (
    SELECT operon_name, genome, protein, query_name, count(*) AS n FROM (${screen_operon_sets}) GROUP BY ALL
)
SELECT operon_name, genome, protein, query_name, full_score, coalesce(n, 0) AS n_kept
FROM (SELECT *, target_name AS protein FROM predicted_hits)
JOIN (SELECT DISTINCT operon_name, hmm_name AS query_name FROM profile_metadata WHERE operon_name IS NOT NULL)
    USING (query_name)
LEFT JOIN kept USING (operon_name, genome, protein, query_name)
