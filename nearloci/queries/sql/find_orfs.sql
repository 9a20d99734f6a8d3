-- uses: six_frame_genes
SELECT genome, scaffold, protein_id, scaffold || '_' || protein_id AS protein, start_pos, end_pos, strand
FROM six_frame_genes
