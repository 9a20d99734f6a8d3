-- uses: export_exchange_files, verify_exchange_files, validate_tool_output
SELECT files.file_name, owner, IF(n_unfinished > 0, 'withdrawn', status) AS status, n_bytes
FROM verify_exchange_files files
JOIN (SELECT DISTINCT genome, file_name FROM export_exchange_files) named
    ON named.file_name = split_part(files.file_name, '/', 2)
JOIN validate_tool_output USING (genome)
