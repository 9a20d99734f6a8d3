-- uses: predicted_hits
WITH raw_hits AS (SELECT * FROM predicted_hits), orfs AS (SELECT * FROM predict_genes)
SELECT * FROM (${find_operons})
