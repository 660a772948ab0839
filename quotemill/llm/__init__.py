"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer `doc_id` and a string `text`. Both are nullable, and duplicate
rows are allowed. Other columns pass through unchanged, unless an operator overwrites one with an
output column of the same name. Empty input produces an empty result with the usual schema.
"""
