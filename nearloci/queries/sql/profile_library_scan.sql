WITH lines AS (
    SELECT file_path, generate_subscripts(parts, 1) AS line_no,
           regexp_extract_all(unnest(parts), '[^[:space:]]+') AS words
    FROM (SELECT file_path, string_split(file_text, chr(10)) AS parts FROM profile_files)
), blocks AS (
    SELECT *, min(line_no) FILTER (words = ['//']) OVER (PARTITION BY file_path ORDER BY line_no DESC) AS closed_at
    FROM lines
), tags AS (
    SELECT file_path, closed_at, min(line_no) FILTER (words[1] = 'HMM') AS model_at,
           first(words[2] ORDER BY line_no) FILTER (words[1] = 'NAME') AS query_name,
           first(words[2] ORDER BY line_no) FILTER (words[1] = 'ACC') AS accession,
           TRY_CAST(first(words[2] ORDER BY line_no) FILTER (words[1] = 'LENG') AS INT) AS n_positions,
           first([replace(w, ';', '') FOR w IN words IF w <> ';'] ORDER BY line_no) FILTER (words[1] = 'TC') AS tc
    FROM blocks
    GROUP BY file_path, closed_at
), positions AS (
    SELECT file_path, closed_at, TRY_CAST(words[1] AS INT) AS pos, words[2:21] AS costs
    FROM blocks JOIN tags USING (file_path, closed_at)
    WHERE line_no > model_at AND regexp_full_match(
        array_to_string(words[1:21], ' '), '[0-9]+( (\*|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)){20}')
), accepted AS (
    SELECT tags.*
    FROM tags JOIN (SELECT file_path, closed_at, list(pos ORDER BY pos) AS found FROM positions GROUP BY ALL)
         USING (file_path, closed_at)
    WHERE query_name IS NOT NULL AND len(found) = n_positions AND found = range(1, len(found) + 1)
    QUALIFY 1 = row_number() OVER (PARTITION BY query_name ORDER BY file_path, closed_at)
)
SELECT query_name, accession, n_positions, TRY_CAST(tc[2] AS DOUBLE) AS tc_seq, TRY_CAST(tc[3] AS DOUBLE) AS tc_dom,
       pos, residue, greatest(round(1000 * (ln(20) - TRY_CAST(cost AS DOUBLE)) / ln(2)), -10000)::INT AS score,
       1 = row_number() OVER (PARTITION BY query_name, pos ORDER BY score DESC, residue) AS is_consensus
FROM accepted
JOIN (SELECT *, unnest(costs) AS cost, unnest(string_split('ACDEFGHIKLMNPQRSTVWY', '')) AS residue FROM positions)
     USING (file_path, closed_at)
