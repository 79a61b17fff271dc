"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column; extra columns
are allowed. Null text is treated as empty. Rows with the same ID and text are duplicates of one
document and get the same result. Where order matters, documents sort by ascending ID with nulls
last, and ties between different texts are broken in an arbitrary but deterministic order.
"""
