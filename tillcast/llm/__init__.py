"""Text corpus preparation for language model training: filtering, deduplication, formatting, packing and search.

Operators take DataFrames and select only the columns they need, usually ``doc_id`` and ``text``, so extra columns
cannot cause name collisions. :mod:`tillcast.llm.queries` applies them to the tables in a data directory.
"""
