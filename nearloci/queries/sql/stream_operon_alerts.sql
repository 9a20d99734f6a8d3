-- uses: operon_genes
SELECT genome, operon_name, len(expected) AS n_genes, max(shown_at) AS completed_at
FROM (
    SELECT genome, operon_name, gene, min(loaded_at) AS shown_at
    FROM raw_hits JOIN profile_metadata ON hmm_name = query_name
    WHERE gene IS NOT NULL
    GROUP BY ALL
) JOIN operon_genes USING (operon_name)
GROUP BY genome, operon_name, expected
HAVING count(*) = len(expected)
