"""Preparing documents for language-model training.

Each module is one operation on a table of documents or web pages: a general
operator that takes DataFrames, and a job that runs it over the tables of a
folder.
"""
