SELECT make_timestamp(epoch_us(searched_at))::DATE AS search_day, query_name, count(*) AS n_rows,
       count(DISTINCT (genome, target_name)) AS n_proteins,
       count(*) FILTER (epoch_us(loaded_at) - epoch_us(searched_at) > 86400000000) AS n_late,
       max(nullif(full_score, 'NaN')) AS max_score
FROM raw_hits
GROUP BY ALL
