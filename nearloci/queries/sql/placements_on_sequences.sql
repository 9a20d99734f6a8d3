-- The best seeded placement of each profile of profile_library_scan on each protein of a table "sequences".
WITH numbered AS MATERIALIZED (
    SELECT genome, protein, string_split(sequence, '') AS letters, length(sequence) AS size, row_number() OVER () AS id
    FROM sequences
), letters AS MATERIALIZED (
    SELECT id, size, generate_subscripts(letters, 1) AS place, unnest(letters) AS residue FROM numbered
), seeds AS (
    SELECT query_name, n_positions, pos, residue || lead(residue) OVER along || lead(residue, 2) OVER along AS word
    FROM profile_library_scan
    WHERE is_consensus
    WINDOW along AS (PARTITION BY query_name ORDER BY pos)
), seeded AS (
    SELECT DISTINCT id, query_name, n_positions, place - pos + 1 AS match_start
    FROM (SELECT *, residue || lead(residue) OVER along || lead(residue, 2) OVER along AS word
          FROM letters WINDOW along AS (PARTITION BY id ORDER BY place))
    JOIN seeds USING (word)
    WHERE place >= pos AND place - pos + n_positions <= size
), covered AS MATERIALIZED (
    SELECT s.id, query_name, match_start, pos, residue
    FROM (SELECT *, unnest(range(1, n_positions + 1)) AS pos FROM seeded) s
    JOIN letters l ON l.id = s.id AND l.place = match_start + pos - 1
), scored AS (
    SELECT id, query_name, match_start, sum(score) AS total
    FROM covered LEFT JOIN profile_library_scan USING (query_name, pos, residue)
    GROUP BY id, query_name, match_start
)
SELECT genome, protein, query_name, total / 1000 AS full_score, match_start::INT AS match_start
FROM scored JOIN numbered USING (id)
QUALIFY 1 = row_number() OVER (PARTITION BY genome, protein, query_name ORDER BY total DESC, match_start)
