-- uses: annotate_hits
WITH matched AS (SELECT DISTINCT genome, scaffold, protein, protein_id FROM annotate_hits), pairs AS (
    SELECT same_operon, abs(a.protein_id - b.protein_id) AS distance
    FROM pair_labels l
    JOIN matched a ON a.genome = l.genome AND a.protein = protein_a
    JOIN matched b ON b.genome = l.genome AND b.protein = protein_b AND a.scaffold = b.scaffold
    WHERE NOT held_out
), counts AS (
    SELECT threshold::INT AS threshold,
           (SELECT count(*) FROM pairs WHERE same_operon AND distance <= threshold) AS n_tp,
           (SELECT count(*) FROM pairs WHERE NOT same_operon AND distance <= threshold) AS n_fp,
           (SELECT count(*) FROM pairs WHERE same_operon AND distance > threshold) AS n_fn
    FROM range(1, 51) thresholds(threshold)
)
SELECT *, coalesce(2 * n_tp / nullif(2 * n_tp + n_fp + n_fn, 0), 0) AS f1,
       1 = row_number() OVER (ORDER BY f1 DESC, threshold) AS is_best
FROM counts
