"""Reading and writing the service's tables."""

from helpmatch.sources.tables import TableSet, read_table, read_tables

__all__ = ["TableSet", "read_table", "read_tables"]
