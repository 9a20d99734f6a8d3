-- uses: predicted_hits
WITH raw_hits AS (SELECT * FROM predicted_hits), orfs AS (SELECT * FROM predict_genes)
SELECT genome, scaffold, first_id, last_id, start_pos, end_pos, n_orfs, gene_order, file_path
FROM (${cluster_summary}) JOIN (SELECT DISTINCT genome, file_path FROM genome_records WHERE is_current) USING (genome)
