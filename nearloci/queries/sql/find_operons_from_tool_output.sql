-- uses: hit_table_scan, orf_catalog
WITH raw_hits AS (SELECT * FROM hit_table_scan), orfs AS (SELECT * FROM orf_catalog)
SELECT * FROM (${find_operons})
