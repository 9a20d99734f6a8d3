-- uses: hit_table_scan, orf_catalog
SELECT h.genome, library, line_no, record_no, protein, start_pos, end_pos, strand, query_name, full_evalue, full_score
FROM hit_table_scan h JOIN orf_catalog c ON c.genome = h.genome AND c.protein = h.target_name
