-- uses: find_operons, hits_loaded_before_march
WITH raw_hits AS (SELECT * FROM hits_loaded_before_march)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS delta
FROM (SELECT *, 1 AS sign FROM find_operons UNION ALL SELECT *, -1 FROM (${find_operons}))
GROUP BY ALL
HAVING sum(sign) <> 0
