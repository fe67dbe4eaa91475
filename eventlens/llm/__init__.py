"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a DataFrame of documents.  ``queries``
holds the jobs that apply them to the tables of a data folder.
"""
