"""Preparing documents for training language models: filters, duplicates, scores and mixing."""
