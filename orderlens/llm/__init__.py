"""Operators that prepare large text corpora and embeddings for language-model training."""
