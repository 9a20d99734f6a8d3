-- uses: orf_catalog
SELECT genome, protein, start_pos, end_pos, strand,
       if(genome IN (SELECT genome FROM orfs), 'replaced', 'added') AS origin
FROM orf_catalog
UNION ALL
SELECT genome, protein, start_pos, end_pos, strand, 'kept' FROM orfs ANTI JOIN orf_catalog USING (genome)
