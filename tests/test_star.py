from martkit.operators.star import denormalize, lookup, totals


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_denormalize_equals_full_outer_join_on_both_paths(spark):
    fact = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None), (5, "X"), (5, "X")], "id int, code string")
    dim = spark.createDataFrame([("A", "Alpha"), ("B", "Beta"), ("B", "Beta 2"), ("Z", "Idle"), (None, "Nameless")],
                                "key string, name string")
    expected = _rows(fact.join(dim, fact["code"] == dim["key"], "full"))
    assert _rows(denormalize(fact, dim, "code", "key")) == expected
    assert _rows(denormalize(fact, dim, "code", "key", max_rows=0)) == expected


def test_lookup_keeps_every_fact_row_and_fans_out(spark):
    fact = spark.createDataFrame([(1, "A"), (2, "Q"), (3, None)], "id int, code string")
    dim = spark.createDataFrame([("A", "one"), ("A", "two")], "key string, name string")
    got = _rows(lookup(fact, dim, "code", "key", columns=["name"]))
    assert got == _rows(spark.createDataFrame(
        [(1, "A", "one"), (1, "A", "two"), (2, "Q", None), (3, None, None)], "id int, code string, name string"))


def test_totals_null_groups_and_all_null_sums(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), ("b", None)], "k string, v int")
    got = {r[0]: r[1] for r in totals(df, ["k"], ["v"]).collect()}
    assert got == {"a": 1, None: 2, "b": None}
