"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization, sharding, archives.

Operators take documents with `doc_id` and `text` columns. Unless noted otherwise, null text is treated as empty, a
null ID is valid and sorts last, duplicate rows each produce their own result, and empty input gives empty output.
Extra columns are ignored, so their names can't collide; filters pass them through unchanged.
"""
