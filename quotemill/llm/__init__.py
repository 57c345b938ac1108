"""Operators that turn a corpus of documents into training data for language models.

Input DataFrames must have the columns ``doc_id`` (an integer) and ``text``. Some operators also
require ``lang`` or ``source``. Nothing else in quotemill depends on this package.
"""
