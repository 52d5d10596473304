"""Operators that prepare text corpora for training language models.

Documents are rows with a bigint `doc_id` and a string `text`. Operators that add columns overwrite
any existing columns with the same names and preserve all others.
"""
