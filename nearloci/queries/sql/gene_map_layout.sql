-- uses: join_orientation, scaffolds_per_genome
SELECT genome, scaffold, protein, start_pos, end_pos, strand, gene_name, color,
       dense_rank() OVER (PARTITION BY genome ORDER BY scaffold) AS panel_no,
       n_scaffolds AS n_panels, panel_start, panel_end, invert,
       if(invert, panel_end - end_pos + 1, start_pos - panel_start + 1) AS x_start,
       if(invert, panel_end - start_pos + 1, end_pos - panel_start + 1) AS x_end,
       if(invert, -strand, strand) AS x_strand
FROM kept_hits JOIN join_orientation USING (genome, scaffold) JOIN scaffolds_per_genome USING (genome)
