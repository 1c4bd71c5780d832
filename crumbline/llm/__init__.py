"""Preparation of training data for language models: deduplication, filtering, mixing and output."""
