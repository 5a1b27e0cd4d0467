"""Preparing text corpora for language-model training.

Each module holds one operator, a function from DataFrame to DataFrame (or to
files and back); ``jobs`` applies them to the tables of a data folder.
"""
