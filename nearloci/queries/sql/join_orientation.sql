-- uses: scaffold_extent, anchor_orientation
SELECT e.*, coalesce(invert, false) AS invert FROM scaffold_extent e LEFT JOIN anchor_orientation USING (genome)
