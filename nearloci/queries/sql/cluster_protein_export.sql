-- uses: find_operons
SELECT gene_name, genome, protein, genome || '|' || protein AS header,
       regexp_replace(first(residues ORDER BY length(residues) DESC, residues), '\*$', '') AS residues
FROM find_operons JOIN proteins USING (genome, protein)
WHERE gene_name IS NOT NULL AND residues <> ''
GROUP BY gene_name, genome, protein
