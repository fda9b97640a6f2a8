"""Replace several outputs of a date in one step.

Every publish writes all outputs of a date into a version folder of its own. Readers find
the current version by a marker, an empty file whose name ends in that folder's name. A
publish is released by adding a marker with a higher number, which a file system does in
one step. So readers meet all old outputs or all new ones, and a publish that stops
earlier changes nothing. Older versions stay readable for those who still read them;
remove them as your retention rules allow.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from martkit.sinks.files import date_stamp
from martkit.sources.files import SnapshotMissing


def new_version(root: str, run_date: dt.date | str) -> str:
    """The folder for another version of the date's outputs; nobody reads it yet."""
    return f"{root.rstrip('/')}/versions/{date_stamp(run_date)}-{uuid.uuid4().hex[:12]}"


def _markers(spark: SparkSession, root: str, run_date: dt.date | str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/releases/{date_stamp(run_date)}")
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(status.getPath().getName() for status in store.listStatus(folder)) if store.exists(folder) else []
    return store, folder, names


def release(spark: SparkSession, root: str, run_date: dt.date | str, version: str) -> None:
    """Make a complete version the date's current one."""
    store, folder, names = _markers(spark, root, run_date)
    store.mkdirs(folder)
    number = int(names[-1].split("_")[0]) + 1 if names else 1
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:08d}_{version.rsplit('/', 1)[-1]}")
    if not store.createNewFile(marker):
        raise OSError(f"could not release {version}")


def released(spark: SparkSession, root: str, run_date: dt.date | str) -> str:
    """The folder of the date's current version."""
    _, folder, names = _markers(spark, root, run_date)
    if not names:
        raise SnapshotMissing(f"nothing was released in {folder.toString()}")
    return f"{root.rstrip('/')}/versions/{names[-1].split('_', 1)[1]}"
