-- uses: kept_hits
SELECT genome, count(DISTINCT scaffold) AS n_scaffolds FROM kept_hits GROUP BY genome
