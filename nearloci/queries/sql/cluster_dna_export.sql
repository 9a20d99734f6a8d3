-- uses: find_operons_from_tool_output, scaffold_bases
WITH annotated AS (SELECT * EXCLUDE (upstream_dist, downstream_dist) FROM find_operons_from_tool_output), spans AS (
    SELECT genome, scaffold, min(protein_id) AS first_id, min(start_pos) AS start_pos, max(end_pos) AS end_pos,
           first(strand ORDER BY row_no) FILTER (gene_name = 'qlxA') IS NOT DISTINCT FROM -1 AS is_reversed
    FROM (${chains_of_annotated})
    GROUP BY genome, scaffold, cluster_id
    HAVING count(DISTINCT protein_id) >= 2
), regions AS (
    SELECT genome, scaffold, first_id, greatest(start_pos - 200, 1) AS region_start,
           least(end_pos + 200, length(bases)) AS region_end, is_reversed, bases
    FROM spans JOIN scaffold_bases USING (genome, scaffold)
)
SELECT * REPLACE (
    if(is_reversed, translate(reverse(bases[region_start:region_end]), 'ACGT', 'TGCA'), bases[region_start:region_end])
        AS bases)
FROM regions
WHERE region_start <= region_end
