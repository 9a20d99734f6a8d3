"""Column expressions for names, text and sequences."""
