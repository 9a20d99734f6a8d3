-- uses: profile_library_scan, prepared_proteins
WITH sequences AS (SELECT DISTINCT '' AS genome, sequence AS protein, sequence FROM prepared_proteins)
SELECT *, log2(20 * (n_observed + 1) / (sum(n_observed) OVER (PARTITION BY query_name, pos) + 20)) AS score_bits
FROM (
    SELECT query_name, pos, residue, count(*) FILTER (protein[match_start + pos - 1] = residue) AS n_observed
    FROM (${placements_on_sequences}) JOIN cutoffs USING (query_name) JOIN profile_library_scan USING (query_name)
    WHERE full_score >= min_score
    GROUP BY query_name, pos, residue
)
