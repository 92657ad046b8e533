"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Nothing else in the library depends on this package. Its README describes the operators.
"""
