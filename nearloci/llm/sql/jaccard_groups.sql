WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[start:start + 2], ' ')
                   FOR start IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
intersections AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle) WHERE a <> b GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM intersections JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 10 * n_shared >= 9 * (one.n_shingles + other.n_shingles - n_shared)),
reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = node)
SELECT doc_id, n_shingles, min(node) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
