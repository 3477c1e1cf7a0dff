"""Operators for preparing text corpora: cleaning, deduplication, search, mixing and tokenisation."""
