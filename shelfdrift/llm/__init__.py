"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Each module documents one operator and its
algorithm; :mod:`shelfdrift.llm.queries` applies them to the tables in a data directory.
"""
