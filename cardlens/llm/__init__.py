"""Operators for preparing text corpora and searching embeddings, on Spark.

Each module holds one operator with a general interface; ``jobs`` applies them to whole
tables. Nothing outside this package depends on it.
"""
