-- uses: orf_catalog
WITH proteins AS (SELECT * FROM orf_catalog)
SELECT * FROM (${hits_above_cutoffs})
