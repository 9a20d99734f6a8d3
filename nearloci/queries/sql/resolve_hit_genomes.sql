SELECT protein, n_hits, count(DISTINCT o.genome) AS n_genomes,
       CASE n_genomes WHEN 0 THEN 'missing' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS status,
       if(n_genomes = 1, min(o.genome), NULL) AS genome
FROM (SELECT target_name AS protein, count(*) AS n_hits FROM raw_hits GROUP BY ALL) LEFT JOIN orfs o USING (protein)
GROUP BY protein, n_hits
