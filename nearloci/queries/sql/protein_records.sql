WITH fasta_files AS (SELECT * FROM protein_files), split AS (
    SELECT *, string_split(header, ' # ') AS fields,
           coalesce(fields[1] <> '' AND regexp_full_match(fields[2], '[0-9]{1,18}')
                    AND regexp_full_match(fields[3], '[0-9]{1,18}') AND fields[4] IN ('1', '-1'), false) AS is_valid
    FROM (${records_of_fasta_files})
    WHERE is_current
)
SELECT genome, record_no, header, is_valid, if(is_valid, fields[1], NULL) AS protein,
       if(is_valid, fields[2], NULL)::BIGINT AS start_pos, if(is_valid, fields[3], NULL)::BIGINT AS end_pos,
       if(is_valid, fields[4], NULL)::INT AS strand, sequence AS residues
FROM split
