"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text`` columns. Operators pass other input columns
through, overwriting any that share a name with an output column.
"""
