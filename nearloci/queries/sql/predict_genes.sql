-- uses: six_frame_genes
SELECT genome, scaffold || '_' || protein_id AS protein, start_pos, end_pos, strand, residues FROM six_frame_genes
