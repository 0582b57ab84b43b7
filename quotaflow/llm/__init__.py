"""Preparation of text corpora for language-model training.

Column functions and table operators that scan, score, deduplicate and pack
documents.  Each module holds one operator; ``jobs`` applies them to the
tables of a data folder.
"""
