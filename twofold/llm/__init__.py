"""Operators that turn a web-scale corpus into training data for language models.

Operators read only the specified columns, so other columns may have any names. They process whole texts of any
length, with memory usage that scales with the longest text, and return an empty result for empty input. Each documents
how it handles nulls, ties and duplicate rows. The rest of the library does not depend on this package.
"""
