"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes DataFrames and columns by name, and a
ready-to-run job over a folder of tables (``documents``, ``labels``).  Nothing
outside this package imports it.
"""
