"""Operators for preparing language-model training text.

Each module holds one operator with a general interface over DataFrames, and a
job that applies it to the tables of a folder with production parameters. The
rest of the library doesn't depend on this subpackage.
"""
