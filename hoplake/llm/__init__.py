"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Per-document operators are column functions;
cross-document operators take and return DataFrames with ``doc_id`` and ``text`` columns.
"""
