-- uses: fasta_scan
SELECT genome, regexp_extract(header, '^[^[:space:]]*') AS scaffold,
       translate(bases, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS bases
FROM fasta_scan
WHERE scaffold <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY genome, scaffold ORDER BY record_no)
