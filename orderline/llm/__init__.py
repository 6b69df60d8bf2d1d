"""Operators that prepare text and vectors for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and whatever else the table carries), pages or embeddings.  Nothing outside
this package imports it.
"""
