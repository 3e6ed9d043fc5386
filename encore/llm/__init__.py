"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator with its own interface; ``queries.py`` applies them to
whole tables. Nothing else in the library imports this package.
"""
