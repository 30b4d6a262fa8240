"""Operators that prepare web and document text for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the stored tables.
"""
