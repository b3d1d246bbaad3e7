"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames. Documents need a ``text`` column and, where a unique key is
required, an integer ``doc_id``. Other columns pass through unchanged, except that an output column
overwrites an input column of the same name. Empty input produces empty output.
"""
