"""Operators for preparing language-model training text: filtering, deduplication,
secret scans, tokenising and archives. Nothing else in the library imports this package."""
