"""Readers: parquet tables, CSV drops, dated snapshots, JDBC tables, typed loads."""

from martkit.sources.files import SnapshotMissing, read_csv_text, read_snapshot
from martkit.sources.jdbc import jdbc_options, read_jdbc
from martkit.sources.tables import TableSource

__all__ = [
    "SnapshotMissing",
    "TableSource",
    "jdbc_options",
    "read_csv_text",
    "read_jdbc",
    "read_snapshot",
]
