-- uses: scaffold_bases, genetic_code
WITH frames AS (
    SELECT genome, scaffold, length(bases) AS size, strand, shift,
           regexp_extract_all(if(strand = 1, bases, translate(reverse(bases), 'ACGT', 'TGCA'))[shift + 1:], '(?s)...')
               AS codons
    FROM (SELECT *, unnest([1, 1, 1, -1, -1, -1]) AS strand, unnest([0, 1, 2, 0, 1, 2]) AS shift FROM scaffold_bases)
), segments AS (
    SELECT *, count(*) FILTER (coalesce(residue, '*') = '*')
                  OVER (PARTITION BY genome, scaffold, strand, shift ORDER BY place DESC) AS segment
    FROM (SELECT * EXCLUDE (codons), unnest(codons) AS codon, shift + 3 * generate_subscripts(codons, 1) - 2 AS place
          FROM frames)
    LEFT JOIN genetic_code USING (codon)
), found AS (
    SELECT genome, scaffold, size, strand, min(place) FILTER (codon = 'ATG') AS first_base, max(place) + 2 AS last_base,
           regexp_extract(string_agg(coalesce(residue, 'X'), '' ORDER BY place), 'M.*\*$') AS residues
    FROM segments
    GROUP BY genome, scaffold, size, strand, shift, segment
)
SELECT *, row_number() OVER (PARTITION BY genome, scaffold ORDER BY start_pos, end_pos, strand) AS protein_id
FROM (
    SELECT genome, scaffold, if(strand = 1, first_base, size - last_base + 1) AS start_pos,
           if(strand = 1, last_base, size - first_base + 1) AS end_pos, strand, residues
    FROM found
    WHERE length(residues) >= 30
)
