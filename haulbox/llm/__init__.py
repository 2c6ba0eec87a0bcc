"""Preparation of text corpora for language-model training.

Each module holds one operator that takes a DataFrame of documents (or web
pages) and returns a DataFrame.  ``haulbox.llm.queries`` applies them to the
tables of a folder.
"""
