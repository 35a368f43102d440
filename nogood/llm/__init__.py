"""Operators for preparing a corpus of documents for language-model training."""
