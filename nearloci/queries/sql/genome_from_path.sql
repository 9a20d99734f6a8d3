WITH fasta_files AS (SELECT * FROM genome_files UNION ALL SELECT * FROM protein_files)
SELECT file_path, genome FROM (${named_fasta_files})
