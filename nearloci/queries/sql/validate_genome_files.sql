-- uses: genome_records
SELECT *, n_records > 0 AND NOT has_preamble AND n_unnamed + n_repeated + n_empty = 0 AS is_clean
FROM (
    SELECT file_path, genome, is_current, count(name) AS n_records, count(*) FILTER (name = '') AS n_unnamed,
           count(nullif(name, '')) - count(DISTINCT nullif(name, '')) AS n_repeated,
           count(name) FILTER (sequence = '') AS n_empty,
           sum(if(record_no > 0, length(regexp_replace(sequence, '[ACGTacgt]+', '', 'g')), 0))::BIGINT AS n_ambiguous,
           bool_or(record_no = 0 AND sequence <> '') AS has_preamble
    FROM (SELECT *, regexp_extract(header, '^[^[:space:]]*') AS name FROM genome_records)
    GROUP BY file_path, genome, is_current
)
