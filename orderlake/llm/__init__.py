"""Operators that prepare a text corpus for training language models.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to the corpus tables with production parameters.  Nothing else in the library
depends on this subpackage.
"""
