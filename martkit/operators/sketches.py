"""Quantiles, distinct counts and heavy hitters that stay bounded per group.

* Exact quantiles come from a histogram: rows are counted per (group, value)
  with map-side partial aggregation, and the quantile is read from cumulative
  counts. Work per group is bounded by its number of distinct values, not its
  row count, so a hot group is never held in one task's memory.
* Approximate quantiles use Spark's mergeable quantile sketch
  (``percentile_approx``), one pass, fixed memory per group.
* Approximate distinct counts use HyperLogLog++ (``approx_count_distinct``).
* Heavy hitters are counted exactly with spill-capable hash aggregation and
  then cut to the top ``k`` with a per-task bounded top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probabilities: dict[str, float]) -> DataFrame:
    """Per group, the count ``n`` and each named quantile of ``value`` by linear
    interpolation between closest ranks: with sorted x(1)..x(n) and
    h = 1 + (n - 1) p, the quantile is x(floor h) + frac(h) (x(floor h + 1) - x(floor h)).

    NULL values are ignored; groups with no value are absent.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__v")).agg(
        F.count(F.lit(1)).alias("__c"))
    w_cum = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    hist = hist.withColumn("__cum", F.sum("__c").over(w_cum)).withColumn("__n", F.sum("__c").over(w_all))
    aggs = [F.max("__n").alias("n")]
    for name, p in probabilities.items():
        h = F.lit(1.0) + (F.col("__n") - 1) * F.lit(p)
        lo = F.floor(h)
        aggs += [F.min(F.when(F.col("__cum") >= lo, F.col("__v"))).alias(f"__{name}_lo"),
                 F.min(F.when(F.col("__cum") >= lo + 1, F.col("__v"))).alias(f"__{name}_hi"),
                 F.max(h - lo).alias(f"__{name}_frac")]
    out = hist.groupBy(*keys).agg(*aggs)
    cols = [*keys, "n"]
    for name in probabilities:
        lo, hi, frac = F.col(f"__{name}_lo"), F.col(f"__{name}_hi"), F.col(f"__{name}_frac")
        cols.append((lo + F.when(frac > 0, frac * (hi - lo)).otherwise(F.lit(0.0))).cast("double").alias(name))
    return out.select(*cols)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, the count ``n`` and approximate quantiles (values of the
    group whose rank is within about n / accuracy of the target rank)."""
    probs = list(probabilities.values())
    sketch = F.percentile_approx(value, probs, accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                                                 sketch.alias("__q"))
    return out.select(*keys, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(probabilities)])


def approx_distinct(column: str, relative_sd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values of ``column``."""
    return F.approx_count_distinct(column, rsd=relative_sd)


def top_k_counts(df: DataFrame, keys: Sequence[str], k: int, count_name: str = "n",
                 rank_name: str = "rank") -> DataFrame:
    """The ``k`` most frequent key combinations with their counts, ranked 1..k
    by count descending and then by the keys ascending."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), *[F.col(c).asc() for c in keys]]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_name), *keys, count_name)
