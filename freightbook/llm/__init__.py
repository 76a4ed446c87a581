"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They process each
text in full, treat null text as empty, and return one row per input row, so empty input gives empty
output. Other columns are ignored regardless of name, and functions that filter or rewrite documents
pass them through. Embedding operators take ``vec_id`` and ``embedding`` columns instead.
"""
