-- uses: hit_table_scan, gather_hit_tables
SELECT 'archive' AS origin, * EXCLUDE (searched_at, loaded_at) FROM raw_hits
UNION ALL SELECT 'tool', * EXCLUDE (library, line_no) FROM hit_table_scan
UNION ALL SELECT 'tsv', * FROM gather_hit_tables
