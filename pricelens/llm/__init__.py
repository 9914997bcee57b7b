"""Operators for preparing text and embedding corpora for model training.

Each module holds one operator and takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Nothing outside this subpackage uses it.
"""
