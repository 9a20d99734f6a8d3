-- uses: result_lines
SELECT genome, library, line_no,
       words[1] AS target_name, words[2] AS target_accession, words[3] AS query_name, words[4] AS query_accession,
       words[5]::DOUBLE AS full_evalue, words[6]::DOUBLE AS full_score, words[7]::DOUBLE AS full_bias,
       words[8]::DOUBLE AS dom_evalue, words[9]::DOUBLE AS dom_score, words[10]::DOUBLE AS dom_bias,
       words[11]::DOUBLE AS exp_dom, words[12]::INT AS reg, words[13]::INT AS clu, words[14]::INT AS ov,
       words[15]::INT AS env, words[16]::INT AS dom, words[17]::INT AS rep, words[18]::INT AS inc, rest AS description
FROM result_lines
WHERE is_valid
