"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` applies them to the tables of a
corpus folder.  Nothing outside this package imports it.
"""
