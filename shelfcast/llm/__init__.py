"""Operators that clean, deduplicate, protect and mix text corpora for training language models."""
