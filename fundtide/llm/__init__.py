"""Operators that turn a raw text corpus into training data for language models.

Spark handles partitioning, shuffling and storage, while each task processes bounded-size Arrow batches
with NumPy. The rest of the library does not depend on this package.
"""
