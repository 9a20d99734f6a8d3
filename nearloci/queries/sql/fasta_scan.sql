-- uses: genome_records
SELECT genome, record_no, header, length(sequence) AS n_bases, sequence AS bases
FROM genome_records
WHERE is_current AND record_no > 0
