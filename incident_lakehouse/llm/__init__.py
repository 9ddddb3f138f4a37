"""Operators that prepare text and vectors for training language models.

Every operator takes DataFrames and returns DataFrames.  A function ending in
``_query`` applies one operator to a whole table of a data folder.
"""
