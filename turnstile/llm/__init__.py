"""Operators that prepare text documents as training data for language models."""
