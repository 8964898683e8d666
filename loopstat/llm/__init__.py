"""Preparing text corpora for language-model training: filtering, deduplication, packing and export.

Each module holds one operator, a function from DataFrames to a DataFrame.
``jobs`` runs each of them over the tables of a data folder.
"""
