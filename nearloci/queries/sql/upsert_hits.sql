SELECT genome, target_name AS protein, query_name, full_evalue, full_score, dom_evalue, dom_score, searched_at
FROM raw_hits
QUALIFY 1 = row_number() OVER (
    PARTITION BY genome, target_name, query_name
    ORDER BY searched_at DESC, loaded_at DESC, full_score DESC NULLS LAST, dom_score DESC NULLS LAST,
             full_evalue DESC NULLS LAST, dom_evalue DESC NULLS LAST)
