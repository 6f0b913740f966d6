"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite input columns of the same name and preserve all others.
"""
