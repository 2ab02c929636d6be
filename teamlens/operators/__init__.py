"""Operators: pure functions from DataFrames to a DataFrame.

They never run actions, except the bounded size probe of a lookup before it is
broadcast, and they use built-in column expressions only.
"""
