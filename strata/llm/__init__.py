"""Operators that prepare text and embedding tables for model training.

Each module holds one operator as functions over DataFrames; ``jobs`` binds
them to the tables of a data folder.  Nothing else in ``strata`` imports
this package.
"""
