"""Operators that turn a raw document collection into language-model training data.

Each module holds one operator from DataFrames to DataFrames; ``jobs`` applies
them to stored tables.  Nothing outside this package imports it.
"""
