"""Structured Streaming jobs that incrementally update a stored table as hits and files arrive."""
