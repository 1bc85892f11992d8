"""Corpus preprocessing for language model training: filtering, deduplication, packing and search.

Operators read either the ``doc_id`` and ``text`` columns or the ``vec_id`` and ``embedding``
columns, and ignore all others regardless of name. Unless documented otherwise, null text is treated
as empty, invalid UTF-8 bytes are treated as U+FFFD, each row is a separate document even if its id
is null or duplicated, and empty input produces empty output. Text is never truncated, so a task
holds even a very long document in memory in full.
"""
