"""Preparing text corpora for language-model training: scoring, filtering, deduplication, sharding, tokens.

Operators take DataFrames and column names and return DataFrames; ``queries``
holds the named jobs over a tables folder. Operators share these rules unless
their docstring says otherwise: NULL text counts as empty text, repeated rows
each get their own result, an empty table gives an empty result with the same
columns, and an output column replaces an input column of the same name.
"""
