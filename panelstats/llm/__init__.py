"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and the names of its columns, reads only those
columns, and returns a DataFrame. Intermediate tables go below the session's shared
checkpoint folder.
"""
