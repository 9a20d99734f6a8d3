-- uses: translated_calls
SELECT genome, protein, record_no, translation AS residues FROM translated_calls WHERE gene_bases IS NOT NULL
