"""Preparing a text corpus for training language models: filters, near-duplicates, mixing, tokens."""
