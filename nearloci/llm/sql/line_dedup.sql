WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
filled AS (
    SELECT doc_id, line_no, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content != ''),
windows AS (
    SELECT doc_id, line_no AS first_line, lead(line_no, 2) OVER along AS last_line,
           [content, lead(content, 1) OVER along, lead(content, 2) OVER along] AS contents
    FROM filled WINDOW along AS (PARTITION BY doc_id ORDER BY line_no)),
later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS line_no, true AS goes FROM later),
marked AS (
    SELECT *, goes AND lag(goes) OVER (PARTITION BY doc_id ORDER BY line_no) IS NULL AS opens
    FROM lines LEFT JOIN removed USING (doc_id, line_no))
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') END AS text,
       count(goes) AS n_lines_removed, count(*) FILTER (opens) AS n_spans
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
