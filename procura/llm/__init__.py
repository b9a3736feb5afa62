"""Operators for preparing language-model training data: deduplication, decontamination, filtering, tokens, search and scoring."""
