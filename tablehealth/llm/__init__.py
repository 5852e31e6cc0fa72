"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to the corpus tables of a data folder.
"""
