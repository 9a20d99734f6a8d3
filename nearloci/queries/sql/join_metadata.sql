-- uses: project_hits
SELECT query_name, h.* EXCLUDE (query_name), gene AS gene_name, color
FROM project_hits h JOIN profile_metadata ON hmm_name = query_name
