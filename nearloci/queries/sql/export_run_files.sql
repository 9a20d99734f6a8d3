-- uses: export_exchange_files, find_operons_from_tool_output
WITH library AS (
    SELECT file_path, generate_subscripts(lines, 1) AS place, unnest(lines) AS line, len(lines) AS n_lines
    FROM (SELECT file_path, string_split(file_text, chr(10)) AS lines FROM profile_files)
), headers(file_name, suffix, names) AS (
    VALUES ('orf_summary.tsv', '_orf_summary.tsv', 'genome protein start end strand'),
           ('qlx_summary.tsv', '.cleaned.tsv',
            'target_name target_accession query_name query_accession full_E-value full_score full_bias '
                || 'dom_E-value dom_score dom_bias exp reg clu ov env dom rep inc description'),
           ('qlx_filtered_summary.tsv', NULL,
            'genome scaffold protein_id protein start end strand query_name gene_name full_E-value full_score '
                || 'dom_E-value dom_score color upstream_dist downstream_dist')
)
SELECT file_name, 1::BIGINT AS line_no, replace(names, ' ', chr(9)) AS line_text FROM headers
UNION ALL BY NAME
SELECT 'qlx.hmm' AS file_name, row_number() OVER (ORDER BY file_path, place) AS line_no,
       regexp_replace(line, '\r$', '') AS line_text
FROM library WHERE place < n_lines OR line <> ''
UNION ALL BY NAME
SELECT headers.file_name, line_text,
       1 + row_number() OVER (PARTITION BY headers.file_name ORDER BY tables.file_name, tables.line_no) AS line_no
FROM export_exchange_files tables JOIN headers ON ends_with(tables.file_name, suffix) WHERE tables.line_no > 1
UNION ALL BY NAME
SELECT 'qlx_filtered_summary.tsv' AS file_name,
       1 + row_number() OVER (
           ORDER BY genome, scaffold, protein_id, query_name, gene_name NULLS FIRST, protein,
                    start_pos NULLS FIRST, end_pos NULLS FIRST, strand NULLS FIRST,
                    full_evalue NULLS FIRST, full_score NULLS FIRST, dom_evalue NULLS FIRST, dom_score NULLS FIRST,
                    color NULLS FIRST, upstream_dist = 0, downstream_dist <> 0
       ) AS line_no,
       array_to_string([regexp_replace(coalesce(field, ''), '[\t\r\n]', ' ', 'g') FOR field IN [
           genome, scaffold, protein_id::VARCHAR, protein, start_pos::VARCHAR, end_pos::VARCHAR, strand::VARCHAR,
           query_name, gene_name, '', '', '', '', color, upstream_dist::VARCHAR, downstream_dist::VARCHAR
       ]], chr(9)) AS line_text,
       full_evalue, full_score, dom_evalue, dom_score
FROM find_operons_from_tool_output
