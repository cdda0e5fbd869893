"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames with at least ``doc_id`` and ``text`` columns. ``queries`` applies
them to a directory of tables. Nothing else in meritline depends on this package.
"""
