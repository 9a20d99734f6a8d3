-- uses: prepared_proteins
WITH nodes AS (
    SELECT *, row_number() OVER (ORDER BY genome, protein) AS node
    FROM (SELECT genome, protein FROM proteins EXCEPT SELECT genome, target_name FROM raw_hits)
), words AS (
    SELECT node, word, count(*) OVER (PARTITION BY node) AS n
    FROM (SELECT node, substr(sequence, unnest(range(1, length(sequence))), 8) AS word
          FROM nodes JOIN prepared_proteins USING (genome, protein))
    WHERE regexp_full_match(word, '[ACDEFGHIKLMNPQRSTVWY]{8}')
    GROUP BY node, word
), links AS MATERIALIZED (
    SELECT x.node AS a, y.node AS b
    FROM words x JOIN words y USING (word)
    GROUP BY x.node, y.node, x.n, y.n
    HAVING 4 * count(*) >= x.n + y.n - count(*)
)
SELECT m.genome, m.protein, f.genome AS family_genome, f.protein AS family_protein,
       count(*) OVER (PARTITION BY component) AS family_size
FROM (${components_of_links}) c JOIN nodes m ON m.node = c.node JOIN nodes f ON f.node = c.component
