WITH fasta_files AS (SELECT * FROM genome_files)
SELECT * FROM (${records_of_fasta_files})
