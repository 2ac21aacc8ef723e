"""Preparation of language-model training data: documents and web pages as Spark tables.

Each module holds one operator with its own interface (DataFrames and column names in,
DataFrames out); ``queries`` applies them to the tables of a folder.
"""
