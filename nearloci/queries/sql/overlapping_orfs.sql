-- uses: orf_index
SELECT a.genome, a.scaffold, a.protein_id AS protein_id_a, b.protein_id AS protein_id_b,
       least(a.end_pos, b.end_pos) - greatest(a.start_pos, b.start_pos) + 1 AS n_shared,
       (a.start_pos <= b.start_pos AND b.end_pos <= a.end_pos)
           OR (b.start_pos <= a.start_pos AND a.end_pos <= b.end_pos) AS is_nested,
       a.strand = b.strand AS same_strand
FROM orf_index a
JOIN orf_index b ON a.genome = b.genome AND a.scaffold = b.scaffold AND a.protein_id < b.protein_id
                AND a.start_pos <= b.end_pos AND b.start_pos <= a.end_pos
WHERE n_shared >= 60
