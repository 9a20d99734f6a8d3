-- uses: find_operons
SELECT genome,
       count(DISTINCT protein) FILTER (gene_name = 'qlxA') AS qlx_a,
       count(DISTINCT protein) FILTER (gene_name = 'qlxB') AS qlx_b,
       count(DISTINCT protein) FILTER (gene_name = 'qlxC') AS qlx_c,
       count(DISTINCT protein) FILTER (gene_name = 'qlxD') AS qlx_d,
       count(DISTINCT protein) FILTER (gene_name = 'qlxE') AS qlx_e,
       count(DISTINCT protein) FILTER (gene_name = 'qlxF') AS qlx_f,
       count(DISTINCT protein) FILTER (gene_name = 'qlxG') AS qlx_g,
       count(DISTINCT protein) FILTER (gene_name = 'qlxH') AS qlx_h,
       count(DISTINCT gene_name) FILTER (regexp_full_match(gene_name, 'qlx[A-H]'))::INT AS n_present
FROM (SELECT DISTINCT genome FROM orfs) LEFT JOIN find_operons USING (genome)
GROUP BY genome
