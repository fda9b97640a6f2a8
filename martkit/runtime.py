"""Session-level helpers: the shared work folder and size guards.

Jobs that must persist intermediate results (staged snapshots, lineage cuts in
iterative algorithms, streaming progress) write below the folder the cluster
names in ``spark.checkpoint.dir``. That folder is shared by every executor, so a
lost executor never loses a persisted result. A folder of our own is only
created when the setting is missing and the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS_SETTING = "spark.martkit.broadcastMaxRows"
DEFAULT_BROADCAST_MAX_ROWS = 200_000


# Local fallback folders, one per application, for sessions without the setting.
_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for persisted intermediate data.

    Reads ``spark.checkpoint.dir``. When it is unset and the master is local (as
    in tests), a fresh folder is created once per application and registered as
    the checkpoint folder. On a cluster an unset setting is an error, because a
    machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
        )
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="martkit-work-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the work root for one job run."""
    return f"{work_root(spark)}/martkit-runs/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable (shared) folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(spark)}/martkit-checkpoints")


def broadcast_max_rows(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_ROWS_SETTING, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    Runs a bounded action: at most ``limit + 1`` rows are counted, so the check
    costs the same on a small lookup table and on a huge one.
    """
    return df.limit(limit + 1).count() <= limit


def is_broadcastable(df: DataFrame, max_rows: int | None = None) -> bool:
    """Size guard used before hinting a broadcast of ``df``."""
    spark = df.sparkSession
    return row_count_at_most(df, max_rows if max_rows is not None else broadcast_max_rows(spark))
