"""Operators that prepare a text corpus for language-model training.

Every operator takes and returns DataFrames.  Nothing else in the library
imports this package.
"""
