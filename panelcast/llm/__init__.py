"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a corpus folder (``documents``,
``pages``, ``embeddings``, ``benchmark``, ``labels``).
"""
