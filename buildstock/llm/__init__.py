"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a DataFrame of documents (``doc_id``,
``text`` and any further columns) or pages goes in, a DataFrame comes out.
``jobs`` applies them to the tables of a folder.
"""
