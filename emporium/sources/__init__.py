"""Readers for the raw retail tables and raw CSV files, and table sinks."""

from emporium.sources.raw import RAW_SCHEMAS, RetailTables, read_raw_csv

__all__ = ["RAW_SCHEMAS", "RetailTables", "read_raw_csv"]
