-- uses: kept_hits
SELECT genome, scaffold,
       string_agg(concat(start_pos, ':', end_pos, ':', strand, ':', gene_name, ':', color), ';' ORDER BY row_no)
           AS features
FROM kept_hits
GROUP BY genome, scaffold
