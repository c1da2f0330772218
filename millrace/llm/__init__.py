"""Operators that prepare a text corpus for training language models.

Each operator reads only its documented columns, usually ``doc_id`` and ``text``, and ignores all others
regardless of their names. Nothing else in Millrace imports this package.
"""
