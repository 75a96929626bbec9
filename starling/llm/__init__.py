"""Operators that clean, de-duplicate, index and pack text corpora for language models."""
