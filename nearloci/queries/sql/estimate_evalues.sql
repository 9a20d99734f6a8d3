-- uses: hits_above_cutoffs
WITH sequences AS (SELECT genome, protein, reverse(sequence) AS sequence FROM prepared_proteins), fits AS (
    SELECT query_name, count(*) AS n,
           if(count(DISTINCT full_score) >= 2, stddev_pop(full_score) * sqrt(6) / pi(), NULL) AS beta,
           avg(full_score) - 0.5772156649 * beta AS mu
    FROM (${placements_on_sequences})
    GROUP BY query_name
)
SELECT genome, protein, query_name, full_score, coalesce(n, 0) AS n_decoys,
       n * exp(-(full_score - mu) / beta) AS full_evalue
FROM hits_above_cutoffs LEFT JOIN fits USING (query_name)
