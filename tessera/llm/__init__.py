"""Preparation of text corpora for language-model training.

Each module holds one operation over plain DataFrames; ``jobs`` applies them
to a folder of tables. Nothing outside this package imports it.
"""
