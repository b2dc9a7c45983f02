"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text`` and any
further columns) or of web pages: copies and near copies, repeated passages, personal
data, secrets, quality rules, URL rules, tokenization, packing and sharding. A module's
operator takes and returns DataFrames; its job function takes ``(spark, data_dir)`` and
reports, for every row of the table, what the operator decided.
"""
