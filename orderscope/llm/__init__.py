"""Preparing text corpora for language-model training: deduplication, tokens, filters."""
