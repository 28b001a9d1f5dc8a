"""Operators that turn raw pages and documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Throughout the package, null
text is treated as empty, words are delimited by ASCII whitespace, and "earlier" means a smaller
``doc_id``, with null IDs sorted last.
"""
