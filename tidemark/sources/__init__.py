"""Readers for exported tables, dictionary snapshots and JDBC sources."""

from tidemark.sources.files import read_table, read_tables

__all__ = ["read_table", "read_tables"]
