"""Preparing text and embeddings for language-model training: deduplication, filtering, packing."""
