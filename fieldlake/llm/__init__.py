"""Operators that turn pages, documents, conversations and embeddings into training data.

Each module implements one DataFrame operator; ``queries`` applies them to the ingested tables.
Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.
"""
