-- uses: profile_library_scan, prepared_proteins
WITH sequences AS (SELECT * FROM prepared_proteins)
SELECT * FROM (${placements_on_sequences})
