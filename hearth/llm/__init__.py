"""Operators that prepare text corpora for language-model training: filter, deduplicate, mix, tokenize, archive."""
