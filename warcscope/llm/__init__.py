"""Preparation of language-model training data: filtering, dedup, tokens, packing."""
