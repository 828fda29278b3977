"""Parquet tables and versioned directories on any file system that Spark can write to.

Each table expects one writer at a time. Readers need no coordination.
"""
