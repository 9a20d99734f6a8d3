-- uses: profile_search
WITH labelled AS (
    SELECT *, EXISTS (SELECT 1 FROM raw_hits h WHERE h.genome = s.genome AND h.target_name = s.protein
                                                  AND h.query_name = s.query_name) AS is_positive
    FROM profile_search s
)
SELECT query_name, count(*) FILTER (is_positive) AS n_positive, count(*) FILTER (NOT is_positive) AS n_negative,
       min_score, count(*) FILTER (is_positive <> (full_score >= min_score)) AS n_errors
FROM labelled JOIN (SELECT DISTINCT query_name, full_score AS min_score FROM labelled WHERE is_positive) USING (query_name)
GROUP BY query_name, min_score
QUALIFY 1 = row_number() OVER (PARTITION BY query_name ORDER BY n_errors, min_score)
