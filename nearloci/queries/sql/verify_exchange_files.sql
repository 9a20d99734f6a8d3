-- uses: export_exchange_files
SELECT folder || '/' || name AS file_name,
       IF(folder = 'cleaned_hit_tables', 'stages/converted_hits', 'stages/catalog') AS owner,
       'sound' AS status, n_bytes, n_bytes AS size, NULL::BIGINT AS damaged_from
FROM (
    SELECT file_name AS name, coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS n_bytes,
           CASE WHEN ends_with(file_name, '.faa') THEN 'proteins'
                WHEN ends_with(file_name, '.cleaned.tsv') THEN 'cleaned_hit_tables'
                ELSE 'orf_tables' END AS folder
    FROM export_exchange_files
    GROUP BY file_name
)
