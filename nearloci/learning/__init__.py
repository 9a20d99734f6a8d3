"""Models fitted with MLlib."""
