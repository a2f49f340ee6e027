"""Preparation of training data for language models: filtering, deduplication, tokenisation, packing and storage.

Each operator is a module of DataFrame functions. ``queries`` applies them to the tables in a corpus directory.
No other part of the project depends on this package.
"""
