"""Operators that prepare text, web pages and embeddings for training language models.

Nothing else in the library depends on this package.
"""
