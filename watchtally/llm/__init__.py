"""Prepare language model training data from a text corpus.

Operators take document DataFrames with required ``doc_id`` and ``text`` columns. Other columns,
regardless of name, are ignored by reports and passed through by filters. Nothing else in the
library depends on this package.
"""
