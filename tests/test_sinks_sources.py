import datetime as dt
import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martkit.sinks import overwrite_partitions, snapshot_path, write_snapshot
from martkit.sources import SnapshotMissing, read_snapshot

SCHEMA = StructType([StructField("name", StringType()), StructField("place", StringType()),
                     StructField("n", LongType())])


def test_rerun_replaces_only_its_date(spark, out_dir):
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    write_snapshot(spark.createDataFrame([("a", "x", 1)], SCHEMA), out_dir, "T", day1)
    write_snapshot(spark.createDataFrame([("b", "y", 2)], SCHEMA), out_dir, "T", day2)
    write_snapshot(spark.createDataFrame([("c", "z", 3), ("d", "z", 4)], SCHEMA), out_dir, "T", day1)
    assert read_snapshot(spark, out_dir, "T", day1, SCHEMA, fmt="parquet").count() == 2
    assert [tuple(r) for r in read_snapshot(spark, out_dir, "T", day2, SCHEMA, fmt="parquet").collect()] == [("b", "y", 2)]
    assert sorted(os.listdir(out_dir)) == ["T_20240101", "T_20240102"]


def test_missing_snapshot_is_an_error(spark, out_dir):
    with pytest.raises(SnapshotMissing):
        read_snapshot(spark, out_dir, "T", "2024-03-01", SCHEMA, fmt="csv")


def test_partition_names_survive(spark, out_dir):
    # Made-up names with a slash, apostrophe, accents, no-break space, a trailing blank and digits.
    names = ["A/B", "O'X", "José", "Café Field", "Trailing ", "007", None]
    rows = [(n, f"p{i}", i) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_snapshot(df, out_dir, "M", "20240105", partition_by=["name", "place"], cluster="hash")
    back = read_snapshot(spark, out_dir, "M", "20240105", SCHEMA, fmt="parquet")
    assert back.columns == ["name", "place", "n"]
    assert sorted(back.collect(), key=lambda r: r["n"]) == sorted(df.collect(), key=lambda r: r["n"])


def test_csv_snapshot_default_text_rules(spark, out_dir):
    df = spark.createDataFrame([("  padded  ", "", 1), (None, "NA", 2)], SCHEMA)
    write_snapshot(df, out_dir, "C", "2024-01-01", fmt="csv")
    back = sorted(read_snapshot(spark, out_dir, "C", "2024-01-01", SCHEMA).collect(), key=lambda r: r["n"])
    assert [tuple(r) for r in back] == [("padded", None, 1), (None, "NA", 2)]


def test_overwrite_partitions_keeps_other_partitions(spark, out_dir):
    df = spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("b", "y", 3)], SCHEMA)
    overwrite_partitions(df, out_dir, ["name"])
    overwrite_partitions(df.where("name = 'b'"), out_dir, ["name"])
    counts = {r[0]: r[1] for r in spark.read.schema(SCHEMA).parquet(out_dir).groupBy("name").count().collect()}
    assert counts == {"a": 1, "b": 2}
    assert snapshot_path("/w", "T", "2024-01-05") == "/w/T_20240105"


def test_lossless_csv_options_keep_text_exact(spark, out_dir):
    from martkit.sinks import LOSSLESS_CSV

    # Made-up text with blanks, empty text, quotes, a line break and a NULL.
    rows = [("  padded  ", "", 1), ('say "hi"', "two\nlines", 2), (None, "NA", 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_snapshot(df, out_dir, "L", "2024-01-01", fmt="csv", **LOSSLESS_CSV)
    back = read_snapshot(spark, out_dir, "L", "2024-01-01", SCHEMA, fmt="csv", **LOSSLESS_CSV)
    assert sorted(back.collect(), key=lambda r: r["n"]) == sorted(df.collect(), key=lambda r: r["n"])


def test_sliced_jdbc_options():
    from martkit.sources import jdbc_options

    # Made-up database address and user name.
    opts = jdbc_options("jdbc:postgresql://db/warehouse", "flights", {"user": "etl"}, column="flight_number",
                        lower_bound=1, upper_bound=7000, num_partitions=16, fetch_size=10000)
    assert opts == {"url": "jdbc:postgresql://db/warehouse", "dbtable": "flights", "user": "etl",
                    "partitionColumn": "flight_number", "lowerBound": "1", "upperBound": "7000",
                    "numPartitions": "16", "fetchsize": "10000"}
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", column="c")
