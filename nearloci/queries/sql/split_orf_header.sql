-- uses: protein_records
SELECT * EXCLUDE (is_valid, residues) FROM protein_records WHERE record_no > 0
