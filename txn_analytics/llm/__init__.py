"""Operators that turn a corpus of documents into training data for language models.

A document table has ``doc_id`` and ``text`` columns; some operators also read ``lang`` or ``source``. Other columns
are ignored or passed through. An output column overwrites any input column with the same name.
"""
