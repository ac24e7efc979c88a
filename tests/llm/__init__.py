"""Corpus operator tests based on brute-force references, exact round trips and held-out labels."""
