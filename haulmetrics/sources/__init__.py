"""Readers: marketplace tables, exported report CSV and operational databases over JDBC."""

from .tables import SCHEMAS, Tables, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "stream_table", "table_path"]
