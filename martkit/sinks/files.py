"""Writing tables and dated snapshots.

A snapshot is a full copy of a table in ``<root>/<name>_<YYYYMMDD>``. Writing it
again for the same date replaces it; snapshots of other dates are untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAST_COMMIT = "mapreduce.fileoutputcommitter.algorithm.version"

# CSV options under which text survives a write and read unchanged: blanks are
# not trimmed, empty text stays empty (NULL is written as \N), quotes are
# escaped by doubling, and quoted line breaks are read back. Pass them to both
# the writer and the reader; Spark's defaults trim text and read '' as NULL.
LOSSLESS_CSV = {
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}


def date_stamp(run_date: dt.date | str) -> str:
    """YYYYMMDD for a date, or for text in YYYY-MM-DD or YYYYMMDD form."""
    if isinstance(run_date, dt.datetime):
        run_date = run_date.date()
    if isinstance(run_date, dt.date):
        return run_date.strftime("%Y%m%d")
    text = str(run_date).strip()
    parsed = dt.datetime.strptime(text, "%Y%m%d" if len(text) == 8 else "%Y-%m-%d")
    return parsed.strftime("%Y%m%d")


def snapshot_path(root: str, name: str, run_date: dt.date | str) -> str:
    return f"{root.rstrip('/')}/{name}_{date_stamp(run_date)}"


def swap_into_place(spark: SparkSession, ready: str, final: str, replaced: str) -> None:
    """Move a finished table to ``final``. An earlier table there moves to ``replaced``
    first, so a reader meets the old table or the new one, never part of either."""
    jvm = spark.sparkContext._jvm
    new, old, aside = (jvm.org.apache.hadoop.fs.Path(p) for p in (ready, final, replaced))
    store = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(old.getParent())
    if store.exists(old):
        store.mkdirs(aside.getParent())
        if not store.rename(old, aside):
            raise OSError(f"could not set {final} aside")
    if not store.rename(new, old):
        raise OSError(f"could not move {ready} to {final}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                mode: str = "overwrite", cluster: str = "rebalance", **options) -> str:
    """Write ``df`` to ``path``; CSV is written with a header.

    Partitioned output gets one directory level per partition column, in the
    given order. ``cluster`` decides how rows meet their directories:

    * ``"rebalance"`` (for large tables): a rebalance hint clusters rows by the
      partition columns so each task writes few directories, while adaptive
      execution splits a hot value over several tasks and merges small ones.
    * ``"hash"`` (for bounded outputs such as marts and dimensions with many
      partition values): a hash repartition by the partition columns keeps
      every value in one file and writes the directories in parallel.
    * ``"none"``: write in the existing partitioning.
    """
    if fmt == "csv":
        options = {"header": True, **options}
    if partition_by:
        if cluster == "rebalance":
            df = df.hint("rebalance", *partition_by)
        elif cluster == "hash":
            # An explicit count on a hash expression is neither merged into one
            # writing task by adaptive execution nor folded into an upstream
            # aggregation's partitioning (which adaptive execution may merge).
            parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartition(parts, F.xxhash64(*partition_by))
        if cluster == "hash":
            # Layouts with thousands of small files commit each task's files
            # straight into place, which halves the commit work.
            options = {FAST_COMMIT: "2", **options}
    writer = df.write.mode(mode).options(**options).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_snapshot(df: DataFrame, root: str, name: str, run_date: dt.date | str,
                   fmt: str = "parquet", partition_by: Sequence[str] = (), cluster: str = "rebalance",
                   **options) -> str:
    """Write a full dated copy of ``df``; a rerun for the same date replaces it."""
    return write_table(df, snapshot_path(root, name, run_date), fmt, partition_by, "overwrite", cluster,
                       **options)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                         fmt: str = "parquet") -> str:
    """Replace only the partitions present in ``df``; other partitions stay.

    Uses Spark's dynamic partition overwrite for this write alone.
    """
    df = df.hint("rebalance", *partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).format(fmt).save(path))
    return path
