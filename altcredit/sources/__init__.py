"""Declared schemas and table I/O."""

from altcredit.sources.schemas import RAW_SCHEMAS, RAW_TABLES, CLEANED_TABLES
from altcredit.sources.tables import read_raw, read_raw_tables, read_table, write_table, workspace

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "CLEANED_TABLES",
    "read_raw",
    "read_raw_tables",
    "read_table",
    "write_table",
    "workspace",
]
