"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the ``documents`` and ``embeddings`` tables.  All operators identify a
document by its id column and read only the columns they name, so further
columns of the input never clash with the columns an operator adds.
"""
