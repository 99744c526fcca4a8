"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them to
the standard tables. The operators are column functions or take and return DataFrames, and
they name every column they use through arguments or aliases of their own, so extra columns
of the caller pass through untouched.
"""
