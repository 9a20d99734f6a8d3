SELECT genome, target_name AS protein, query_name, full_evalue, full_score, dom_evalue, dom_score FROM raw_hits
