-- uses: translated_calls
SELECT genome, record_no, protein, gene_bases,
       CASE WHEN NOT has_scaffold THEN 'no_scaffold'
            WHEN gene_bases IS NULL THEN 'out_of_range'
            WHEN regexp_replace(translation, '\*$', '') = regexp_replace(
                translate(residues, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '\*$', '') THEN 'same'
            ELSE 'different' END AS status
FROM translated_calls
WHERE genome IN (SELECT genome FROM fasta_scan)
