"""Preparing text corpora for language-model training: duplicates, quality, licences, tokens, archives."""
