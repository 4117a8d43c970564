"""Preparation of training data for language models: deduplication, language, privacy, mixing, tokens."""
