"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents or vectors; ``queries``
applies them to the stored tables. Nothing outside this package imports it.
"""
