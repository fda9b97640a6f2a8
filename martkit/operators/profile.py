"""Column profiles: NULLs, distinct values and range of every column.

The table is unpivoted into (column, value) pairs and counted per distinct pair
with map-side partial aggregation, then summarised per column. This costs one
shuffle of distinct values instead of one distinct aggregation per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: row_count, null_count, distinct_count (non-NULL) and
    min_value / max_value written as text (numbers compared as numbers and
    written in plain decimal, text compared in code-point order)."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    entries = [
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(c).cast("decimal(38,10)") if c in numeric else F.lit(None).cast("decimal(38,10)")).alias("num"),
                 (F.lit(None).cast("string") if c in numeric else F.col(c).cast("string")).alias("txt"))
        for c in df.columns
    ]
    pairs = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    counted = pairs.groupBy("column_name", "num", "txt").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("num").isNotNull() | F.col("txt").isNotNull()
    prof = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count_if(present).alias("distinct_count"),
        F.min("num").alias("min_num"), F.max("num").alias("max_num"),
        F.min("txt").alias("min_txt"), F.max("txt").alias("max_txt"))

    def plain(c):
        # Plain decimal text without trailing zeros ("12", "-3.5").
        return F.regexp_replace(F.regexp_replace(c.cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", "")

    return prof.select("column_name", F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint"),
                       "distinct_count",
                       F.coalesce(plain(F.col("min_num")), F.col("min_txt")).alias("min_value"),
                       F.coalesce(plain(F.col("max_num")), F.col("max_txt")).alias("max_value"))
