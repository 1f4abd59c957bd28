"""Preparation of text corpora for language-model training.

Every module holds one operator and the query that applies it to a ``documents`` table
(``doc_id``, ``text``, ...).  Operators take DataFrames or columns and return the same; Spark
partitions and shuffles the work, and numpy does the arithmetic inside tasks.
"""
