"""Sources and sinks: Parquet tables and raw CSV landing files."""

from recordlake.sources.landing import (
    conform_columns,
    conform_name,
    csv_fields,
    csv_records,
    parse_csv_content,
    read_csv,
    read_csv_by_layout,
    read_csv_files_by_layout,
    scan_landing,
    union_conformed,
)
from recordlake.sources.tables import append_partitioned, append_table, overwrite_table, read_table, table_path

__all__ = [
    "append_partitioned",
    "append_table",
    "conform_columns",
    "conform_name",
    "csv_fields",
    "csv_records",
    "overwrite_table",
    "parse_csv_content",
    "read_csv",
    "read_csv_by_layout",
    "read_csv_files_by_layout",
    "read_table",
    "scan_landing",
    "table_path",
    "union_conformed",
]
