-- uses: orf_catalog, scaffold_bases, genetic_code
WITH cut AS (
    SELECT c.*, s.genome IS NOT NULL AS has_scaffold,
           CASE WHEN start_pos BETWEEN 1 AND end_pos AND end_pos <= length(bases) THEN bases[start_pos:end_pos] END
               AS forward,
           if(strand = 1, forward, translate(reverse(forward), 'ACGT', 'TGCA')) AS gene_bases
    FROM orf_catalog c
    LEFT JOIN scaffold_bases s ON s.genome = c.genome AND s.scaffold = regexp_replace(c.protein, '_[^_]*$', '')
), translations AS (
    SELECT genome, record_no,
           string_agg(if(place = 1 AND codon IN ('GTG', 'TTG'), 'M', coalesce(residue, 'X')), '' ORDER BY place) AS letters
    FROM (SELECT genome, record_no, unnest(codons) AS codon, generate_subscripts(codons, 1) AS place
          FROM (SELECT *, regexp_extract_all(gene_bases, '(?s)...') AS codons FROM cut))
    LEFT JOIN genetic_code USING (codon)
    GROUP BY genome, record_no
)
SELECT cut.*, coalesce(letters, '') AS translation FROM cut LEFT JOIN translations USING (genome, record_no)
