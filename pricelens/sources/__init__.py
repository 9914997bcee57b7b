"""Readers and writers: table folders, landed pages, the archive, CSV and JDBC."""
