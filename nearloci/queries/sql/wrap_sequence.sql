SELECT genome, protein, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
FROM (SELECT *, regexp_extract_all(residues, '(?s).{1,75}') AS lines FROM proteins)
