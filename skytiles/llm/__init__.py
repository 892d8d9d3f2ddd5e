"""Operators for preparing text corpora: tokenizing, extraction, archives, search, duplicates, filtering, packing."""
