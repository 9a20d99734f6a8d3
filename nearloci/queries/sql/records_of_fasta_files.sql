-- uses: named_fasta_files
-- Record 0 is the text before a file's first record.
WITH lines AS (
    SELECT file_path, genome, is_current, generate_subscripts(parts, 1) AS line_no,
           regexp_replace(unnest(parts), '[[:space:]]+$', '') AS line
    FROM (SELECT *, string_split(coalesce(file_text, ''), chr(10)) AS parts FROM named_fasta_files)
)
SELECT file_path, genome, is_current, record_no, max(line[2:]) FILTER (line LIKE '>%') AS header,
       coalesce(string_agg(line, '' ORDER BY line_no) FILTER (line NOT LIKE '>%'), '') AS sequence
FROM (SELECT *, count(*) FILTER (line LIKE '>%') OVER (PARTITION BY file_path ORDER BY line_no) AS record_no FROM lines)
GROUP BY file_path, genome, is_current, record_no
