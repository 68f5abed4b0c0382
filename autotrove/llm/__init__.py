"""Preparing text corpora for training language models: filtering, near-duplicates, packing and storage."""
