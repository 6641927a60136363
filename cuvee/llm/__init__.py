"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Null text is treated as an
empty string. Nothing else in the library depends on this package.
"""
