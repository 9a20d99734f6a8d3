-- Each non-empty line under a header, as a map from column name to field. Unreadable numbers are left out.
WITH lines AS (
    SELECT file_path, generate_subscripts(parts, 1) AS line_no, regexp_replace(unnest(parts), '\r$', '') AS line
    FROM (SELECT file_path, string_split(file_text, chr(10)) AS parts FROM tsv_files)
), cells AS (
    SELECT file_path, line_no, generate_subscripts(fields, 1) AS place, unnest(fields) AS field
    FROM (SELECT *, string_split(line, chr(9)) AS fields FROM lines WHERE line <> '')
), headers AS (
    SELECT file_path, field AS name, min(place) AS place,
           CASE WHEN field IN ('start', 'end', 'strand', 'reg', 'clu', 'ov', 'env', 'dom', 'rep', 'inc') THEN '[+-]?[0-9]+'
                WHEN regexp_full_match(field, '(full|dom)_(E-value|score|bias)|exp')
                    THEN '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                ELSE '(?s).+' END AS form
    FROM cells
    WHERE line_no = 1
    GROUP BY file_path, field
)
SELECT file_path, map_from_entries(list((name, field)) FILTER (regexp_full_match(field, form))) AS cell
FROM cells LEFT JOIN headers USING (file_path, place)
WHERE line_no > 1
GROUP BY file_path, line_no
