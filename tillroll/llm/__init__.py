"""Operators for preparing text corpora: cleaning, deduplication, scoring, tokens, packing, search."""
