-- uses: orf_catalog, result_lines
WITH tagged AS (
    SELECT genome, CASE WHEN is_valid THEN 'protein' WHEN record_no > 0 THEN 'bad_record' ELSE 'preamble' END AS tag
    FROM protein_records
    UNION ALL SELECT genome, if(bool_or(line = '# [ok]'), 'finished', 'unfinished') FROM result_lines GROUP BY genome, library
    UNION ALL SELECT genome, if(is_valid, 'hit', 'bad_line') FROM result_lines WHERE is_data
    UNION ALL SELECT l.genome, 'orphan'
              FROM result_lines l ANTI JOIN orf_catalog c ON c.genome = l.genome AND c.protein = l.words[1] WHERE is_valid
)
SELECT genome, bool_or(tag IN ('protein', 'bad_record', 'preamble')) AS has_protein_file,
       count(*) FILTER (tag = 'protein') AS n_proteins, count(*) FILTER (tag = 'bad_record') AS n_bad_records,
       count(*) FILTER (tag IN ('finished', 'unfinished')) AS n_hit_files,
       count(*) FILTER (tag = 'unfinished') AS n_unfinished, count(*) FILTER (tag = 'hit') AS n_hits,
       count(*) FILTER (tag = 'bad_line') AS n_bad_lines, count(*) FILTER (tag = 'orphan') AS n_orphan_hits
FROM tagged
GROUP BY genome
