"""Text corpus preparation for LLM training: cleaning, deduplication, mixing and tokenization.

The operators take DataFrames of documents with ``doc_id`` and ``text`` columns. They use the
library's shared helpers, but nothing in the warehouse depends on them.
"""
