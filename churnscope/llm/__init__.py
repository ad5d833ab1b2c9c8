"""Text-corpus operators: cleaning, scoring and mixing of training documents.

Each module holds one operator over tables of texts and the query that applies
it to a data folder.  Operators name the columns they read and return columns
of their own, so extra columns of the input never clash with theirs.
"""
