"""Readers that parse FASTA, search result, TSV and profile files into typed DataFrames."""
