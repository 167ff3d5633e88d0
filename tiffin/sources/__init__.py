"""Readers and writers at the edges of the warehouse: raw tables, CSV landing files, JSON feeds."""

from tiffin.sources.store import new_table_path, read_stored, replace_table, storage_root, table_path, write_new
from tiffin.sources.tables import RAW_TABLES, read_raw, read_raw_tables

__all__ = [
    "RAW_TABLES",
    "new_table_path",
    "read_raw",
    "read_raw_tables",
    "read_stored",
    "replace_table",
    "storage_root",
    "table_path",
    "write_new",
]
