"""Preparing text corpora for language-model training.

Each module holds one operator: DataFrames in, DataFrames out.  ``jobs``
applies the operators to the tables of one data folder.
"""
