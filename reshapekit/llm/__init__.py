"""Operators that turn a corpus of documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless an operator states otherwise,
NULL text is treated as an empty string, text is never truncated, each input row produces one
output row, empty input produces empty output, and other columns are ignored regardless of name.
"""
