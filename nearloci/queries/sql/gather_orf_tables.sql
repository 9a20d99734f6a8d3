-- uses: tsv_rows
SELECT file_path, cell['genome'] AS genome, cell['protein'] AS protein, TRY_CAST(cell['start'] AS BIGINT) AS start_pos,
       TRY_CAST(cell['end'] AS BIGINT) AS end_pos, TRY_CAST(cell['strand'] AS INT) AS strand
FROM tsv_rows
WHERE ends_with(file_path, '_orf_summary.tsv')
