"""Readers for the retail tables and the landing feeds."""
from shopfloor.sources.tables import (
    RetailTables,
    as_tables,
    catalog_tables,
    read_retail_tables,
    read_table,
    scan_retail_table,
)

__all__ = [
    "RetailTables",
    "as_tables",
    "catalog_tables",
    "read_retail_tables",
    "read_table",
    "scan_retail_table",
]
