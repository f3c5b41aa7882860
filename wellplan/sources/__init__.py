"""Sources and sinks: stored Parquet tables, CSV exports, JDBC tables."""
from wellplan.sources.store import recover_table, replace_table
from wellplan.sources.tables import (
    read_inventory,
    read_properties,
    read_segments,
    read_table,
)

__all__ = [
    "read_inventory",
    "read_properties",
    "read_segments",
    "read_table",
    "recover_table",
    "replace_table",
]
