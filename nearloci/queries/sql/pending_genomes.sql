WITH fasta_files AS (SELECT * FROM genome_files)
SELECT genome, file_path,
       CASE WHEN bool_or(config_hash = 'c7e1a9d4' AND finished_at IS NOT NULL) THEN 'stale'
            WHEN bool_or(config_hash = 'c7e1a9d4') THEN 'stopped'
            WHEN count(config_hash) > 0 THEN 'other_settings' ELSE 'new' END AS reason
FROM (${named_fasta_files}) LEFT JOIN run_manifest USING (genome)
WHERE is_current
GROUP BY genome, file_path
HAVING count(*) FILTER (config_hash = 'c7e1a9d4' AND finished_at >= arrived_at) = 0
