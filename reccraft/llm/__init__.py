"""Operators that prepare text and vectors as training data for language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a data folder. Nothing outside this package
imports it.
"""
