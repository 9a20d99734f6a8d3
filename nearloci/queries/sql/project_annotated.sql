-- uses: gather_hit_tables, gather_orf_tables
WITH raw_hits AS (SELECT * FROM gather_hit_tables), orfs AS (SELECT * FROM gather_orf_tables)
SELECT * FROM (${annotate_hits})
