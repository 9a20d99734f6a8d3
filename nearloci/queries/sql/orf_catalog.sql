-- uses: protein_records
SELECT * EXCLUDE (header, is_valid) FROM protein_records WHERE is_valid
