import math
import random

import numpy as np
from pyspark.sql import functions as F

from martkit.operators.sampling import bernoulli_sample
from martkit.operators.sketches import approx_distinct, approx_quantiles, exact_quantiles, top_k_counts


def _data(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(-20, 300)) for _ in range(3000)] + [("cold", rnd.randint(0, 9)) for _ in range(7)]
    rows += [("one", 5), ("nulls", None)]
    return spark.createDataFrame(rows, "k string, v int"), rows


def test_exact_quantiles_match_linear_interpolation(spark):
    df, rows = _data(spark)
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", {"med": 0.5, "p90": 0.9}).collect()}
    for key in ("hot", "cold", "one"):
        values = [v for k, v in rows if k == key]
        assert got[key]["n"] == len(values)
        assert math.isclose(got[key]["med"], float(np.quantile(values, 0.5)), abs_tol=1e-9)
        assert math.isclose(got[key]["p90"], float(np.quantile(values, 0.9)), abs_tol=1e-9)
    assert "nulls" not in got


def test_approx_quantiles_rank_error(spark):
    df, rows = _data(spark)
    got = approx_quantiles(df, ["k"], "v", {"p50": 0.5, "p99": 0.99}).where("k = 'hot'").first()
    values = sorted(v for k, v in rows if k == "hot")
    n = len(values)
    for name, p in (("p50", 0.5), ("p99", 0.99)):
        lo, hi = values.index(got[name]) + 1, n - values[::-1].index(got[name])
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).cast("string").alias("t"))
    est = df.agg(approx_distinct("t")).first()[0]
    assert abs(est - 5000) <= 0.05 * 5000 + 1


def test_top_k_counts_orders_ties_by_key(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("b",), ("c",)], "x string")
    assert [tuple(r) for r in top_k_counts(df, ["x"], 2).collect()] == [(1, "a", 2), (2, "b", 2)]


def test_bernoulli_sample_is_reproducible_and_bounded(spark, out_dir):
    spark.range(0, 50000).select((F.col("id") % 3).alias("s"), F.lit(1).alias("same")) \
        .write.parquet(f"{out_dir}/t")
    t = spark.read.parquet(f"{out_dir}/t")
    a = bernoulli_sample(t, 0.01, 42).groupBy("s").count().collect()
    b = bernoulli_sample(t.repartition(7), 0.01, 42).groupBy("s").count().collect()
    assert sorted(a) == sorted(b)
    for row in a:
        n = 50000 / 3
        assert abs(row["count"] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
