-- uses: kept_hits
SELECT genome, scaffold, min(start_pos) AS panel_start, max(end_pos) AS panel_end,
       max(end_pos) - min(start_pos) + 1 AS panel_length
FROM kept_hits
GROUP BY genome, scaffold
