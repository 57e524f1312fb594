"""Prepare text corpora for language-model training: filter, deduplicate, mix, format and encode them.

Nothing else in the library depends on this package. It requires `xxhash`, `zstandard` and `tokenizers`.
"""
