"""Operators that turn a raw text corpus into training data for language models.

Operators take DataFrames with the standard columns defined in ``tables`` and read only those.
When an operator passes its input columns through, a result column overwrites any input column of
the same name. Nothing outside this subpackage depends on it.
"""
