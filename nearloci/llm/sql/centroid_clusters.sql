WITH RECURSIVE vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
cells AS MATERIALIZED (SELECT vec_id, unnest(range(64)) AS dimension, unnest(vector) AS x FROM vectors),
seeds AS (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INTEGER AS cluster, vector
    FROM vectors QUALIFY cluster < 40),
centroids AS (
    SELECT 0 AS round_no, cluster, unnest(range(64)) AS dimension, unnest(vector) AS centre FROM seeds
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, cluster, sum((x - centre) * (x - centre)) AS distance
            FROM cells JOIN centroids USING (dimension) GROUP BY ALL),
        members AS (SELECT vec_id, first(cluster ORDER BY distance, cluster) AS cluster FROM distances GROUP BY vec_id),
        means AS (
            SELECT cluster, dimension, floor(sum(x) / count(*))::BIGINT AS mean
            FROM members JOIN cells USING (vec_id) GROUP BY ALL)
        SELECT round_no + 1, cluster, dimension, coalesce(mean, centre)
        FROM centroids LEFT JOIN means USING (cluster, dimension) WHERE round_no < 5)),
final_centroids AS (SELECT * FROM centroids WHERE round_no = 5),
digests AS (
    SELECT cluster, sha256(string_agg(centre::VARCHAR, ',' ORDER BY dimension)) AS centroid_sha256
    FROM final_centroids GROUP BY cluster),
assigned AS (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM cells JOIN final_centroids USING (dimension) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN digests USING (cluster)
