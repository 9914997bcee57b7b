"""Structured Streaming versions of the ingest, history and pair-log jobs."""
