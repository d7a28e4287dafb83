"""Operators for preparing text corpora: identification, filtering, deduplication, mixing, encoding and search."""
