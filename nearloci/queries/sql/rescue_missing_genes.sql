-- uses: hit_table_scan, scaffold_bases, genetic_code, profile_library_scan
WITH members AS (
    SELECT DISTINCT operon_name, gene AS gene_name, hmm_name AS query_name
    FROM profile_metadata WHERE operon_name IS NOT NULL AND gene IS NOT NULL
), found AS (
    SELECT DISTINCT genome, operon_name, gene_name
    FROM hit_table_scan JOIN members USING (query_name) SEMI JOIN fasta_scan USING (genome)
), missing AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT genome, operon_name FROM found) JOIN members USING (operon_name)
    ANTI JOIN found USING (genome, operon_name, gene_name)
), frames AS MATERIALIZED (
    SELECT genome, scaffold, length(bases) AS size, strand, shift, row_number() OVER () AS id,
           regexp_extract_all(if(strand = 1, bases, translate(reverse(bases), 'ACGT', 'TGCA'))[shift + 1:], '(?s)...')
               AS codons
    FROM (SELECT *, unnest([1, 1, 1, -1, -1, -1]) AS strand, unnest([0, 1, 2, 0, 1, 2]) AS shift
          FROM scaffold_bases SEMI JOIN missing USING (genome))
), letters AS MATERIALIZED (
    SELECT genome, id, n_letters, place, coalesce(residue, 'X') AS residue
    FROM (SELECT genome, id, len(codons) - (codons[-1] IN ('TAA', 'TAG', 'TGA'))::INT AS n_letters,
                 unnest(codons) AS codon, generate_subscripts(codons, 1) AS place FROM frames)
    LEFT JOIN genetic_code USING (codon)
), seeds AS MATERIALIZED (
    SELECT DISTINCT genome, query_name, n_positions, pos, word
    FROM (SELECT *, residue || lead(residue) OVER along || lead(residue, 2) OVER along AS word
          FROM profile_library_scan WHERE is_consensus WINDOW along AS (PARTITION BY query_name ORDER BY pos))
    JOIN missing USING (query_name)
), seeded AS (
    SELECT DISTINCT id, query_name, n_positions, place - pos AS skipped
    FROM (SELECT *, residue || lead(residue) OVER along || lead(residue, 2) OVER along AS word
          FROM letters WINDOW along AS (PARTITION BY id ORDER BY place))
    JOIN seeds USING (genome, word)
    WHERE place >= pos AND place - pos + n_positions <= n_letters
), covered AS MATERIALIZED (
    SELECT s.*, residue
    FROM (SELECT *, unnest(range(1, n_positions + 1)) AS pos FROM seeded) s
    JOIN letters l ON l.id = s.id AND l.place = skipped + pos
), placed AS (
    SELECT genome, query_name, scaffold,
           if(strand = 1, shift + 3 * skipped + 1, size - shift - 3 * (skipped + n_positions) + 1) AS start_pos,
           start_pos + 3 * n_positions - 1 AS end_pos, strand, total / 1000 AS full_score
    FROM (SELECT id, query_name, c.n_positions, skipped, sum(score) AS total
          FROM covered c LEFT JOIN profile_library_scan USING (query_name, pos, residue) GROUP BY ALL)
    JOIN (SELECT * EXCLUDE (codons) FROM frames) USING (id)
)
SELECT m.genome, operon_name, gene_name, p.* EXCLUDE (genome), coalesce(full_score >= min_score, false) AS is_rescued
FROM missing m
LEFT JOIN placed p ON p.genome = m.genome AND p.query_name = m.query_name
LEFT JOIN cutoffs c ON c.query_name = p.query_name
QUALIFY 1 = row_number() OVER (PARTITION BY m.genome, operon_name, gene_name
                               ORDER BY full_score DESC NULLS LAST, p.query_name, scaffold, start_pos, strand)
