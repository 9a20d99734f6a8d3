-- uses: protein_records, result_lines
WITH fasta_files AS (SELECT * FROM protein_files), stems AS (
    SELECT genome, regexp_replace(regexp_replace(split_part(file_path, '/', -1), '\.gz$', ''), '\.[^.]*$', '') AS stem
    FROM (${named_fasta_files})
    WHERE is_current
), files AS (
    SELECT genome, stem || '_cleaned.faa' AS file_name,
           flatten(list(list_prepend('>' || protein, regexp_extract_all(residues, '(?s).{1,75}')) ORDER BY record_no)
                       FILTER (is_valid)) AS lines
    FROM stems LEFT JOIN protein_records USING (genome)
    GROUP BY genome, stem
    UNION ALL
    SELECT genome, file_name,
           [array_to_string([regexp_replace(field, '[\t\r]', ' ', 'g') FOR field IN fields], chr(9))
            FOR fields IN list_prepend(string_split(names, ' '), records)]
    FROM (
        SELECT genome, stem || '_orf_summary.tsv' AS file_name, 'genome protein start end strand' AS names,
               list(list_prepend(genome, string_split(header, ' # ')[:4]) ORDER BY record_no) FILTER (is_valid) AS records
        FROM stems LEFT JOIN protein_records USING (genome)
        GROUP BY genome, stem
        UNION ALL
        SELECT genome, regexp_replace(name, 'hmmtbl$', 'cleaned.tsv'),
               'target_name target_accession query_name query_accession full_E-value full_score full_bias '
                   || 'dom_E-value dom_score dom_bias exp reg clu ov env dom rep inc description',
               list(list_append(words[:18], rest) ORDER BY line_no) FILTER (is_valid)
        FROM result_lines
        GROUP BY genome, name
    )
)
SELECT genome, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text FROM files
UNION ALL
SELECT genome, file_name, 0, NULL FROM files WHERE lines IS NULL
