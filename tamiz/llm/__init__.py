"""Operators that turn a text corpus into training data for language models.

They take DataFrames of documents with a bigint `doc_id` and a `text` column. Null text is treated as empty.
Operators read only the columns they specify and ignore all others, regardless of name. The rest of the library
doesn't depend on this package.
"""
