"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and a ``(spark, root)`` query that applies it to a
whole table. Nothing outside this package imports it.
"""
