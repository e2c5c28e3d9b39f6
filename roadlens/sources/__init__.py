"""Declared schemas and readers for the tables and streams."""

from roadlens.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
