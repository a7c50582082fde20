"""Preparing text corpora for language-model training: filtering, near copies, personal data, tokens and packing."""
