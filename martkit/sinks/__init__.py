"""Writers: plain and partitioned tables, dated snapshots, partition-scoped overwrite."""

from martkit.sinks.files import (
    LOSSLESS_CSV,
    date_stamp,
    overwrite_partitions,
    snapshot_path,
    write_snapshot,
    write_table,
)

__all__ = ["LOSSLESS_CSV", "date_stamp", "overwrite_partitions", "snapshot_path", "write_snapshot", "write_table"]
