"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Each module holds one operator;
``jobs`` has one function of (spark, folder) per operator over whole tables.
"""
