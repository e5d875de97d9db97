"""Readers and writers: raw record tables, CSV export lines and the summary store."""

from usagelens.sources.csv_lines import (
    REQUIRED_HEADERS,
    scan_csv_exports,
    validate_csv_files,
)
from usagelens.sources.csv_files import read_csv_exports
from usagelens.sources.store import JdbcTableStore, ParquetTableStore
from usagelens.sources.tables import USER_TEXT_COLUMNS, read_table, read_user_records

__all__ = [
    "REQUIRED_HEADERS",
    "scan_csv_exports",
    "validate_csv_files",
    "read_csv_exports",
    "JdbcTableStore",
    "ParquetTableStore",
    "USER_TEXT_COLUMNS",
    "read_table",
    "read_user_records",
]
