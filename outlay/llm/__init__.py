"""Operators that clean, deduplicate, search and pack text corpora for model training."""
