-- uses: project_hits
SELECT * FROM project_hits JOIN orfs USING (genome, protein)
