"""Corpus preprocessing for language model training: filtering, deduplication, scanning, scoring and packing."""
