-- The trimmed lines of the current result files; a null file has one empty line.
WITH current_files AS (
    SELECT split_part(file_path, '/', -1) AS name,
           split_part(regexp_extract(name, '(?s)^(.*)_cleaned_(.*)\.hmmtbl$', 1), '_genomic', 1) AS genome,
           regexp_extract(name, '(?s)^(.*)_cleaned_(.*)\.hmmtbl$', 2) AS library,
           string_split(coalesce(file_text, ''), chr(10)) AS parts
    FROM hit_files
    WHERE regexp_full_match(name, '(?s).*_cleaned_.*\.hmmtbl')
    QUALIFY 1 = row_number() OVER (PARTITION BY genome, library ORDER BY arrived_at DESC, file_path DESC)
), lines AS (
    SELECT name, genome, library, generate_subscripts(parts, 1) AS line_no,
           regexp_replace(unnest(parts), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line
    FROM current_files
), split AS (
    SELECT *, line <> '' AND line NOT LIKE '#%' AS is_data, regexp_split_to_array(line, '[[:space:]]+') AS words,
           regexp_replace(line, '^(?:[^[:space:]]+[[:space:]]+){18}', '') AS rest
    FROM lines
)
SELECT *, is_data AND len(words) >= 19
          AND list_bool_and([regexp_full_match(w, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') FOR w IN words[5:11]])
          AND list_bool_and([regexp_full_match(w, '[0-9]{1,9}') FOR w IN words[12:18]]) AS is_valid
FROM split
