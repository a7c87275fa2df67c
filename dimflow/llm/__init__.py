"""Operators that clean, score, search and encode text corpora for training language models."""
