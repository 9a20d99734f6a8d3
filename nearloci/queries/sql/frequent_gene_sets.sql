-- uses: clusters_with_genes
-- A set is closed if it is all that the clusters holding it share. Each step adds a gene and closes again.
WITH RECURSIVE members AS (
    SELECT number, unnest(gene_set) AS gene FROM (SELECT gene_set, row_number() OVER () AS number FROM clusters_with_genes)
), holders AS (
    SELECT gene, list(number ORDER BY number) AS numbers FROM members GROUP BY gene
), total AS (
    SELECT count(*) AS n FROM clusters_with_genes
), supports(numbers) AS (
    SELECT numbers FROM holders
    UNION
    SELECT list(number ORDER BY number)
    FROM (SELECT numbers, unnest(numbers) AS number FROM supports) JOIN members USING (number)
    GROUP BY numbers, gene
    HAVING count(*) >= 5 AND 100 * count(*) >= (SELECT n FROM total)
)
SELECT string_agg(gene, ',' ORDER BY gene) AS gene_set, count(*)::INT AS n_genes, len(s.numbers) AS n_clusters,
       len(s.numbers) / (SELECT n FROM total) AS cluster_share
FROM supports s JOIN holders h ON list_has_all(h.numbers, s.numbers)
WHERE len(s.numbers) >= 5 AND 100 * len(s.numbers) >= (SELECT n FROM total)
GROUP BY s.numbers
HAVING count(*) >= 2
