-- uses: resolve_hit_genomes
SELECT r.genome, h.* EXCLUDE (genome)
FROM raw_hits h JOIN resolve_hit_genomes r ON r.protein = h.target_name AND r.status = 'unique'
