"""Preparing text corpora for language-model training: deduplication, filtering, mixing
and tokenising of document tables."""
