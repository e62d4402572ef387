"""Operators that turn a text corpus into training data for language models.

A document table has an integer `doc_id` and a string `text`. Additional columns may have any name: operators that
report on documents ignore them, and operators that filter or rewrite documents pass them through.
Nothing else in the library imports this package.
"""
