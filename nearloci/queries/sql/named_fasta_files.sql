-- The rows of a table "fasta_files", with their genome and whether they are its current file.
SELECT *, 1 = row_number() OVER (PARTITION BY genome ORDER BY arrived_at DESC, file_path DESC) AS is_current
FROM (
    SELECT *, split_part(regexp_replace(regexp_replace(split_part(file_path, '/', -1), '\.gz$', ''), '\.[^.]*$', ''),
                         '_genomic', 1) AS genome
    FROM fasta_files
)
