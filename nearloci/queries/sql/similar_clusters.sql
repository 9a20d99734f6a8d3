-- uses: clusters_with_genes
SELECT genome, scaffold, cluster_id, least(forwards, backwards)::INT AS n_edits, backwards < forwards AS is_reversed,
       rank() OVER (ORDER BY least(forwards, backwards)) AS match_rank
FROM (
    SELECT *, array_to_string([if(regexp_full_match(g, 'qlx[A-H]'), g[4], '?') FOR g IN gene_list], '') AS word,
           levenshtein(word, 'ABCDEFGH') AS forwards, levenshtein(reverse(word), 'ABCDEFGH') AS backwards
    FROM clusters_with_genes
)
WHERE regexp_matches(word, '[A-H]')
