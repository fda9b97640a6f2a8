"""Property tests on random small tables with NULL and repeated keys."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martkit.operators import quality as q
from martkit.operators.sketches import exact_quantiles
from martkit.operators.star import denormalize

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: [(v is None, str(v)) for v in t])


@SETTINGS
@given(fact=st.lists(st.tuples(st.integers(0, 5), KEYS), max_size=12),
       dim=st.lists(st.tuples(KEYS, st.text("xyz", max_size=2)), max_size=6))
def test_denormalize_is_a_full_outer_join(spark, fact, dim):
    f = spark.createDataFrame(fact, "id int, code string")
    d = spark.createDataFrame(dim, "key string, name string")
    expected = _sorted(f.join(d, f["code"] == d["key"], "full").collect())
    assert _sorted(denormalize(f, d, "code", "key").collect()) == expected
    assert _sorted(denormalize(f, d, "code", "key", max_rows=0).collect()) == expected


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["g", "h"]), st.integers(-50, 50)), min_size=1, max_size=40),
       p=st.floats(0.0, 1.0))
def test_exact_quantiles_equal_numpy(spark, values, p):
    df = spark.createDataFrame(values, "k string, v int")
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", {"q": p}).collect()}
    for key in {k for k, _ in values}:
        xs = [v for k, v in values if k == key]
        assert got[key]["n"] == len(xs)
        assert abs(got[key]["q"] - float(np.quantile(xs, p))) < 1e-9


@SETTINGS
@given(rows=st.lists(KEYS, max_size=30), parts=st.integers(1, 7))
def test_reports_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(r,) for r in rows], "c string")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    checks = [q.not_null("t", "c"), q.unique("t", "c"), q.found_in("t", "c", "p", "k"), q.in_set("t", "c", ["a"])]
    one = q.run_checks({"t": df, "p": parent}, checks).collect()
    many = q.run_checks({"t": df.repartition(parts), "p": parent}, checks).collect()
    assert one == many
    present = [r for r in rows if r is not None]
    assert one[0]["unexpected_count"] == len(rows) - len(present)
    assert one[1]["unexpected_count"] == sum(1 for r in present if present.count(r) > 1)
    assert one[2]["unexpected_count"] == sum(1 for r in present if r not in ("a", "b"))
