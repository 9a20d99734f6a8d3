SELECT DISTINCT genome, protein,
       translate(regexp_replace(residues, '\*$', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sequence
FROM proteins
WHERE residues IS NOT NULL
