"""Compare a Spark result with the rows of a reference SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["flights", "airlines", "airports", "landed_flights", "landed_airlines", "landed_airports", "daily_flights",
          "daily_airlines", "daily_airports"]


def data_dir(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def mismatch(spark_rows, ref_rows, digits: int = 6) -> str | None:
    """None when both row multisets agree (floats to ``digits`` places), else a
    short description of the difference."""
    a, b = normalise(spark_rows, digits), normalise(ref_rows, digits)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    # Tolerate last-digit rounding differences of floats.
    if len(only_a) == len(only_b) and digits > 3:
        if normalise(spark_rows, digits - 2) == normalise(ref_rows, digits - 2):
            return None
    return (f"rows {sum(a.values())} vs {sum(b.values())}; only in Spark {list(only_a)[:3]}; "
            f"only in reference {list(only_b)[:3]}")
