"""Preparation of training text: deduplication, filtering, extraction and tokenization."""
