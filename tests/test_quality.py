import pytest

from martkit.operators import quality as q
from martkit.schema import ColumnSpec, TableSpec, check_constraints
from pyspark.sql.types import DecimalType, StringType


def report(spark, df, checks, table="t"):
    return {r["position"]: r.asDict() for r in q.run_checks({table: df}, checks).collect()}


def test_unique_counts_every_repeated_row_and_ignores_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "c string")
    r = report(spark, df, [q.unique("t", "c"), q.not_null("t", "c")])
    assert (r[1]["unexpected_count"], r[1]["sample"], r[1]["success"], r[1]["row_count"]) == (2, ["a"], False, 5)
    assert (r[2]["unexpected_count"], r[2]["sample"]) == (2, [])


def test_found_in_ignores_nulls_and_repeated_parent_keys(spark):
    child = spark.createDataFrame([("a",), ("z",), (None,)], "c string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    rows = q.run_checks({"child": child, "parent": parent},
                        [q.found_in("child", "c", "parent", "k")]).collect()
    assert (rows[0]["unexpected_count"], rows[0]["sample"], rows[0]["success"]) == (1, ["z"], False)


def test_checks_pass_on_empty_table(spark):
    empty = spark.createDataFrame([], "c string")
    r = report(spark, empty, [q.not_null("t", "c"), q.unique("t", "c"), q.in_set("t", "c", ["x"]),
                              q.max_length("t", "c", 2)])
    assert all(v["success"] and v["unexpected_count"] == 0 and v["row_count"] == 0 for v in r.values())


def test_missing_column_fails_and_row_count_check(spark):
    df = spark.createDataFrame([("a",), ("b",)], "c string")
    r = report(spark, df, [q.not_null("t", "nope"), q.column_exists("t", "nope"), q.column_exists("t", "c"),
                           q.row_count_equals("t", 2), q.row_count_equals("t", 3)])
    assert [r[i]["success"] for i in range(1, 6)] == [False, False, True, True, False]
    assert r[2]["row_count"] is None and r[4]["unexpected_count"] is None and r[4]["row_count"] == 2


def test_in_set_with_null_values_in_the_set(spark):
    df = spark.createDataFrame([("USA",), ("CAN",), (None,)], "c string")
    r = report(spark, df, [q.in_set("t", "c", ["USA", None])])
    assert (r[1]["unexpected_count"], r[1]["sample"]) == (1, ["CAN"])


def test_sample_is_the_20_smallest_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"v{i:03d}",) for i in range(100)] * 2, "c string")
    a = report(spark, df, [q.unique("t", "c")])[1]
    b = report(spark, df.repartition(13), [q.unique("t", "c")])[1]
    assert a == b and a["sample"] == [f"v{i:03d}" for i in range(20)] and a["unexpected_count"] == 200


def test_require_raises_once_after_all_checks(spark):
    df = spark.createDataFrame([(None,), ("a",), ("a",)], "c string")
    rep = q.run_checks({"t": df}, [q.not_null("t", "c"), q.unique("t", "c")])
    with pytest.raises(q.CheckFailed) as err:
        q.require(rep)
    assert len(err.value.failed) == 2


def test_declared_constraints(spark):
    spec = TableSpec("t", (ColumnSpec("code", StringType(), max_length=2, nullable=False),
                           ColumnSpec("lat", DecimalType(8, 5))), key="code")
    df = spark.createDataFrame([("ABC", "1000"), ("AB", "12.5"), ("AB", "n/a"), (None, None)], "CODE string, LAT string")
    rows = {(r["column_name"], r["constraint_name"]): r for r in
            check_constraints(df, spec, {"code": "CODE", "lat": "LAT"}).collect()}
    assert rows[("CODE", "max_length")]["unexpected_count"] == 1
    assert rows[("CODE", "primary_key")]["unexpected_count"] == 2
    assert rows[("CODE", "not_null")]["unexpected_count"] == 1
    assert rows[("LAT", "numeric")]["unexpected_count"] == 2
    assert rows[("LAT", "numeric")]["sample"] == ["1000", "n/a"]
