SELECT genome, query_name, target_name AS protein, full_score, searched_at AS first_searched_at
FROM raw_hits
WHERE NOT isnan(full_score)
QUALIFY 1 = row_number() OVER (PARTITION BY genome, query_name ORDER BY full_score DESC, target_name, searched_at)
