"""Operators that prepare large text corpora for language-model training.

Every module holds one operator as functions from DataFrames to DataFrames; ``jobs`` applies them
to the tables of a data folder with production settings.
"""
