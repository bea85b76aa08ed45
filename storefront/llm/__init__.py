"""Operators that turn a document store into language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to the
``documents``, ``conversations`` and ``embeddings`` tables.
"""
