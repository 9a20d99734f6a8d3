-- uses: kept_hits
SELECT genome, first(strand ORDER BY row_no) IS NOT DISTINCT FROM -1 AS invert
FROM kept_hits
WHERE gene_name = 'qlxA'
GROUP BY genome
