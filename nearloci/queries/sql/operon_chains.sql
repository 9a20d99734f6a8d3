-- uses: hits_by_operon
WITH annotated AS (SELECT * FROM hits_by_operon WHERE gene_name IS NOT NULL)
SELECT unnest(genome), scaffold, cluster_id, protein_id, gene_name FROM (${chains_of_annotated})
