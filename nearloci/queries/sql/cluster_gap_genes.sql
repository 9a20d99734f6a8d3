-- uses: orf_index, clusters_with_genes
SELECT o.genome, o.scaffold, cluster_id, o.protein_id, o.protein, o.start_pos, o.end_pos, o.strand,
       coalesce((SELECT string_agg(DISTINCT query_name, ',' ORDER BY query_name) FROM raw_hits h
                 WHERE h.genome = o.genome AND h.target_name = o.protein), '') AS unlisted_profiles
FROM (SELECT * FROM orf_index ANTI JOIN annotate_hits USING (genome, scaffold, protein_id)) o
JOIN clusters_with_genes USING (genome, scaffold)
WHERE first_id < o.protein_id AND o.protein_id < last_id
