"""Readers and writers: stored tables, raw feed files and versioned outputs."""

from curricula.sources.tables import read_catalog, read_table
from curricula.sources.sinks import append_status, write_table, write_version

__all__ = ["read_catalog", "read_table", "append_status", "write_table", "write_version"]
