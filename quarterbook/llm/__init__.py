"""Operators that prepare a text corpus and its embeddings for training language models.

The rest of the library does not depend on this package.
"""
