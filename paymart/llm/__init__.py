"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames: scoring and filtering of documents, duplicate and
benchmark detection, tokenising, vector search, sharding, chat formatting and web archives.
``jobs`` applies them to the stored tables.
"""
