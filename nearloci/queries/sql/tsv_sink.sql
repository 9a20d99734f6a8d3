SELECT * EXCLUDE (searched_at, loaded_at) REPLACE (
    nullif(regexp_replace(target_name, '[\t\r\n]', ' ', 'g'), '') AS target_name,
    nullif(regexp_replace(target_accession, '[\t\r\n]', ' ', 'g'), '') AS target_accession,
    nullif(regexp_replace(query_name, '[\t\r\n]', ' ', 'g'), '') AS query_name,
    nullif(regexp_replace(query_accession, '[\t\r\n]', ' ', 'g'), '') AS query_accession,
    nullif(regexp_replace(description, '[\t\r\n]', ' ', 'g'), '') AS description)
FROM raw_hits
