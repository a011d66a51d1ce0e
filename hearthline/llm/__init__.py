"""Text corpus preparation for language model training: filtering, deduplication, tokenization and web archive parsing.

The operators take and return DataFrames; ``queries`` applies each one to the tables in a data directory. Nothing else
in the library depends on this package.
"""
