"""Runnable jobs: each takes a session and the folder of input tables.

The operators under ``pricelens.operators`` work on DataFrames; the functions
here read the tables they need from a table folder, run the operators, write
what a job writes, and return the resulting rows as a DataFrame.
"""
