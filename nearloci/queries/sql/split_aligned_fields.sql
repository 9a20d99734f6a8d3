-- uses: result_lines
SELECT genome, library, line_no, least(len(words), 19)::INT AS n_fields,
       array_to_string(if(len(words) >= 19, list_append(words[1:18], rest), words), e'\t') AS fields
FROM result_lines
WHERE is_data
