-- uses: project_hits, profile_library_scan
SELECT h.*, tc_seq
FROM project_hits h JOIN (SELECT DISTINCT query_name, tc_seq FROM profile_library_scan) USING (query_name)
WHERE nullif(full_score, 'NaN') >= tc_seq
