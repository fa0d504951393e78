"""Operators that prepare text corpora and embeddings for training language models.

Every operator takes and returns Spark DataFrames, and ``queries`` runs each one over a
folder of tables. Documents are rows of ``doc_id`` (unique, not null) and ``text``; other
columns are ignored unless an operator says otherwise.
"""
