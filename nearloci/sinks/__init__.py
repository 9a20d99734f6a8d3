"""Writers for Parquet, TSV, FASTA and profile files, and stored tables that support upserts by key."""
