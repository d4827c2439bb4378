"""Readers and writers at the edges of a pipeline."""

from clicklab.sources.files import (
    load_clean_events,
    read_csv,
    write_by_day,
    write_csv,
    write_parquet,
)
from clicklab.sources.tables import RAW_TABLES, read_table, table_path

__all__ = [
     "RAW_TABLES", "load_clean_events", "read_csv",
    "read_table", "table_path", "write_by_day", "write_csv", "write_parquet",
]
