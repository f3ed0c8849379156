"""Operators that turn a corpus of documents into training data for language models.

Every operator takes DataFrames and returns one; documents are rows of ``doc_id`` and ``text``, and other
columns are ignored or passed through. ``queries`` applies each operator to the tables of a folder.
"""
