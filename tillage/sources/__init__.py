"""Sources and sinks: declared table schemas, Parquet tables, CSV and ``.tbl`` text."""
from tillage.sources.tables import read_table, table_path

__all__ = [
    "read_table",
    "table_path",
]
