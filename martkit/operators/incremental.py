"""A stored totals table kept current by merging batches into it.

Each applied batch writes a new version of the table, the previous version plus
the batch's totals re-summed per key, into ``versions/v<n>-<batch id>``. The
folder name records which batch made the version, so the version and its record
are committed by one write. A batch id already recorded is skipped, so replaying
a batch changes nothing. A crash before the write commits leaves no committed
version (Spark moves data files into place only when the write commits), and
the next attempt redoes it.

The stored table is small (one row per key), so a merge runs as one task: the
previous version and the batch are coalesced into one partition, summed and
written, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MergedTotals:
    """Totals of ``measures`` per ``keys``, stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], measures: Sequence[str],
                 schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.measures = list(measures)
        self.schema = schema
        self._log: list[tuple[int, str]] | None = None

    @property
    def _versions(self) -> str:
        return f"{self.root}/versions"

    def _path(self, version: int, batch_id: str) -> str:
        return f"{self._versions}/v{version:07d}-{batch_id}"

    def _log_rows(self) -> list[tuple[int, str]]:
        if self._log is None:
            try:
                stored = self.spark.read.schema(self.schema).parquet(f"{self._versions}/*")
            except AnalysisException:
                self._log = []
                return self._log
            pattern = r"/v([0-9]+)-([^/]+)/[^/]+$"
            path = F.col("_metadata.file_path")
            names = stored.select(F.regexp_extract(path, pattern, 1).cast("int").alias("v"),
                                  F.regexp_extract(path, pattern, 2).alias("b")).distinct().collect()
            self._log = [(r["v"], r["b"]) for r in names]
        return self._log

    def applied(self) -> set[str]:
        return {b for _, b in self._log_rows()}

    def version(self) -> int:
        return max((v for v, _ in self._log_rows()), default=0)

    def current(self) -> DataFrame:
        rows = self._log_rows()
        if not rows:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(*max(rows)))

    def apply(self, batch_totals: DataFrame, batch_id: str) -> bool:
        """Merge one batch's totals (same columns as the table); False when the
        batch was applied before."""
        if batch_id in self.applied():
            return False
        new_version = self.version() + 1
        both = self.current().unionByName(batch_totals.select(*self.schema.fieldNames())).coalesce(1)
        merged = both.groupBy(*self.keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in self.measures])
        merged.write.mode("overwrite").parquet(self._path(new_version, batch_id))
        self._log = self._log_rows() + [(new_version, batch_id)]
        return True
