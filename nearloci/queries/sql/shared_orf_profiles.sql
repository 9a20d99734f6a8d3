WITH best AS (
    SELECT genome, target_name, query_name, max(nullif(full_score, 'NaN')) AS score,
           count(*) OVER (PARTITION BY query_name) AS n
    FROM raw_hits
    GROUP BY genome, target_name, query_name
)
SELECT a.query_name AS query_a, b.query_name AS query_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
       count(*) FILTER (a.score > b.score) AS n_a_wins, count(*) FILTER (b.score > a.score) AS n_b_wins
FROM best a JOIN best b USING (genome, target_name)
WHERE a.query_name < b.query_name
GROUP BY ALL
