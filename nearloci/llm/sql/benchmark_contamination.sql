WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[start:start + 12], ' ') FOR start IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0),
stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([array_to_string(words[start:start + size - 1], ' ')
                   FOR start IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words) WHERE doc_id IS NOT NULL),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + size)) AS word_no
    FROM stretches JOIN windows USING (size, phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n, count(DISTINCT item) AS n_listed,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(n_listed, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
