SELECT genome, row_number() OVER (PARTITION BY genome ORDER BY record, place) AS line_no, line_text
FROM (
    SELECT genome, record, generate_subscripts(lines, 1) AS place, unnest(lines) AS line_text
    FROM (
        SELECT genome, row_number() OVER (ORDER BY name, letters) AS record,
               list_prepend('>' || name, regexp_extract_all(letters, '.{1,75}')) AS lines
        FROM (SELECT genome, regexp_replace(protein, '[\r\n]', '', 'g') AS name,
                     regexp_replace(coalesce(residues, ''), '[\r\n]', '', 'g') AS letters
              FROM proteins)
    )
)
