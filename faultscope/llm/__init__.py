"""Corpus preparation for language model training: filtering, deduplication, tokenization, sharding and archiving.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library depends on them.
"""
