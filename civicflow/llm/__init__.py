"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them to a folder's
``documents`` table. A document row has ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``; other columns pass through the operators that return documents.
"""
