"""Prepare text corpora for language model training: filtering, deduplication, counting, mixing and archiving.

Nothing else in the library depends on this package. See the README in this directory.
"""
