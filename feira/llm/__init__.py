"""Corpus preparation for language-model training data.

Each module holds one operator over a table of documents (or web pages).  The operators take and
return DataFrames; ``jobs`` applies them to the tables of a folder with production parameters.
"""
