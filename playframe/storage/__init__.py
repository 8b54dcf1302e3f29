"""Parquet table storage on any Hadoop-compatible file system.

Writes are append-only: caller-supplied paths are never overwritten or deleted.
"""
