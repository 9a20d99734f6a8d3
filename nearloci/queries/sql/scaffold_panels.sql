-- uses: scaffolds_per_genome, scaffold_extent, scaffold_features
SELECT genome, scaffold, n_scaffolds, panel_start, panel_end, panel_length, n_features, features
FROM scaffold_extent
JOIN scaffold_features USING (genome, scaffold)
JOIN (SELECT genome, scaffold, count(*) AS n_features FROM kept_hits GROUP BY ALL) USING (genome, scaffold)
JOIN scaffolds_per_genome USING (genome)
