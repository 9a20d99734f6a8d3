-- uses: orf_index, annotate_hits
WITH named AS (
    SELECT genome, scaffold, protein_id, o.strand, count(*) FILTER (gene_name = 'qlxA') > 0 AS is_anchor,
           coalesce(string_agg(DISTINCT gene_name, ',' ORDER BY gene_name), '') AS gene_names
    FROM orf_index o LEFT JOIN annotate_hits USING (genome, scaffold, protein_id)
    GROUP BY genome, scaffold, protein_id, o.strand
)
SELECT genome, scaffold, a.protein_id AS anchor_id, g.protein_id,
       (g.protein_id - a.protein_id) * a.strand AS rel_pos, g.strand * a.strand AS rel_strand, g.gene_names
FROM named a JOIN named g USING (genome, scaffold)
WHERE a.is_anchor AND abs(g.protein_id - a.protein_id) <= 20
