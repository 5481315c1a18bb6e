"""Operators that prepare text corpora for training language models.

Nothing outside this package imports it.  Every operator takes DataFrames and returns one;
``queries`` holds the thin jobs over the ``documents`` and ``pages`` tables.
"""
