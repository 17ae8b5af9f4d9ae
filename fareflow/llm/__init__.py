"""Operators that prepare text corpora for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Each module implements one operator
and documents how it handles null, empty and duplicate rows; ``queries`` applies the operators to
a data directory. Nothing else in fareflow depends on this subpackage.
"""
