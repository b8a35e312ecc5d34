"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and sharding.

Nothing else in the library depends on this subpackage.
"""
