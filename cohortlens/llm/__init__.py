"""Operators that prepare a document corpus for training language models, and the queries that apply them."""
