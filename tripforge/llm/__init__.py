"""Operators that prepare text and embeddings as training data.

Each module holds one operator with its own parameters; ``queries`` applies
them to whole tables and reduces their outputs to comparable columns.
"""
