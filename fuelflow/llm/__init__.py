"""Operators that prepare text corpora for language-model training.

Nothing else in the library depends on this package. Operators take DataFrames and return
DataFrames; the module ``queries`` binds them to the tables of a data folder.
"""
