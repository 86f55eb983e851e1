"""Operators that prepare text for training language models: filters, deduplication, mixing and tokenized output.

Nothing else in the library depends on this package.
"""
