-- uses: tsv_scan
SELECT split_part(regexp_extract(name, '(?s)^(.*)_cleaned_.*\.cleaned\.tsv$', 1), '_genomic', 1) AS genome,
       * EXCLUDE (name, file_path, protein, start_pos, end_pos, strand)
FROM (SELECT * EXCLUDE (genome), split_part(file_path, '/', -1) AS name FROM tsv_scan)
WHERE regexp_full_match(name, '(?s).*_cleaned_.*\.cleaned\.tsv')
