"""Text corpus preprocessing for language-model training: filter, deduplicate, redact and pack.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They read no other
columns unless documented, and treat null text as an empty string.
"""
