-- uses: tsv_rows
SELECT file_path, cell['genome'] AS genome, cell['protein'] AS protein, TRY_CAST(cell['start'] AS BIGINT) AS start_pos,
       TRY_CAST(cell['end'] AS BIGINT) AS end_pos, TRY_CAST(cell['strand'] AS INT) AS strand,
       cell['target_name'] AS target_name, cell['target_accession'] AS target_accession,
       cell['query_name'] AS query_name, cell['query_accession'] AS query_accession,
       cell['full_E-value']::DOUBLE AS full_evalue, cell['full_score']::DOUBLE AS full_score,
       cell['full_bias']::DOUBLE AS full_bias, cell['dom_E-value']::DOUBLE AS dom_evalue,
       cell['dom_score']::DOUBLE AS dom_score, cell['dom_bias']::DOUBLE AS dom_bias, cell['exp']::DOUBLE AS exp_dom,
       TRY_CAST(cell['reg'] AS INT) AS reg, TRY_CAST(cell['clu'] AS INT) AS clu, TRY_CAST(cell['ov'] AS INT) AS ov,
       TRY_CAST(cell['env'] AS INT) AS env, TRY_CAST(cell['dom'] AS INT) AS dom, TRY_CAST(cell['rep'] AS INT) AS rep,
       TRY_CAST(cell['inc'] AS INT) AS inc, cell['description'] AS description
FROM tsv_rows
