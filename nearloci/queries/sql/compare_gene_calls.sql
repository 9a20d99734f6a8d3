-- uses: find_orfs, orf_catalog
WITH own AS (
    SELECT genome, scaffold, start_pos, end_pos, strand, if(strand = 1, end_pos, start_pos) AS stop FROM find_orfs
), outside AS (
    SELECT DISTINCT genome, regexp_replace(protein, '_[^_]*$', '') AS scaffold, start_pos, end_pos, strand,
           if(strand = 1, end_pos, start_pos) AS stop
    FROM orf_catalog
), tagged AS (
    SELECT genome, 'own' AS tag FROM own
    UNION ALL SELECT genome, 'outside' FROM outside
    UNION ALL SELECT genome, 'exact' FROM outside SEMI JOIN own USING (genome, scaffold, start_pos, end_pos, strand)
    UNION ALL SELECT genome, 'same_stop' FROM outside SEMI JOIN own USING (genome, scaffold, strand, stop)
    UNION ALL SELECT genome, 'own_only' FROM own ANTI JOIN outside USING (genome, scaffold, strand, stop)
)
SELECT genome, count(*) FILTER (tag = 'own') AS n_own, count(*) FILTER (tag = 'outside') AS n_outside,
       count(*) FILTER (tag = 'exact') AS n_exact, count(*) FILTER (tag = 'same_stop') AS n_same_stop,
       count(*) FILTER (tag = 'own_only') AS n_own_only, n_same_stop / n_outside AS recall
FROM tagged
WHERE genome IN (SELECT genome FROM fasta_scan INTERSECT SELECT genome FROM orf_catalog)
GROUP BY genome
