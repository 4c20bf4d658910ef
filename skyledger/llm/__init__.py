"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with the columns ``doc_id`` (long) and ``text``. Nothing else in the library depends on
this package.

All operators load each text in full, so a task's memory usage grows with its longest text. Empty input produces
empty output, and ties are broken by id or hash, independent of partitioning. Each function documents how it
handles nulls, duplicate rows and extra columns.
"""
