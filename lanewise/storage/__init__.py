"""Parquet tables with atomic commits, on any file system that Spark can write to.

Committed data is immutable: new data is written to a new directory, then referenced from a small manifest file.
"""
