"""Physical plans: broadcast lookups, pruned scans, no Python evaluation."""

from pyspark.sql import functions as F

from martkit.operators.dedup import repeated_keys
from martkit.plans import analytics, warehouse
from martkit.plans.rotations import delay_propagation_by_airline
from martkit.plans.tables import sources
from tests.flights import made_up_flights, write_tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_broadcasts_lookups_and_prunes_columns(spark, data_root):
    src = sources(spark, f"{data_root}/sf0.001")
    text = plan(warehouse.origin_mart(warehouse.build_fact(src.flights(), src.airlines()), src.airports()))
    assert text.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in text
    assert "EvalPython" not in text
    assert "ReadSchema: struct<airline:string,origin_airport:string,air_system_delay:int" in text


def test_analytics_have_no_python_evaluation(spark, data_root):
    source = f"{data_root}/sf0.001"
    for job in (analytics.delay_cube, analytics.rolling_7day_airline_delay, analytics.carrier_share_by_airport):
        assert "EvalPython" not in plan(job(spark, source))


def test_repeated_keys_tell_nulls_apart(spark):
    rows = [("a", None, 1, [None, 1]), ("a", 1, None, [None, 1]), ("a", 1, None, [1, None]), ("a", 1, None, [1, None]),
            (None, None, None, None), (None, None, None, None), ("b", 2, 2, [])]
    found = repeated_keys(spark.createDataFrame(rows, "k string, x int, y int, z array<int>"), ["k"])
    assert {tuple(r) for r in found.collect()} == {("a", 4, 3), (None, 2, 1)}


def test_rotations_sort_no_columns_that_all_their_legs_share(spark, data_root):
    lines = plan(delay_propagation_by_airline(spark, f"{data_root}/sf0.001")).splitlines()
    sort = next(line for line in lines if "Sort [" in line)
    assert "scheduled_departure#" in sort and not any(f"{c}#" in sort for c in ("year", "month", "cancelled"))


def test_tied_legs_follow_the_order_of_their_other_columns(spark, out_dir):
    """Three legs of one aircraft that differ only in how late they were, one of them given twice."""
    leg = {"year": 2023, "month": 5, "day": 1, "tail_number": "N1", "cancelled": 0, "late_aircraft_delay": 0}
    legs = [leg | {"departure_delay": d, "arrival_delay": a} for d, a in ((None, 20), (5, 3), (30, 40), (30, 40))]
    flights = made_up_flights(spark, 1)
    for values in legs:
        row = made_up_flights(spark, 1).withColumns({c: F.lit(v).cast(flights.schema[c].dataType) for c, v in values.items()})
        flights = flights.unionByName(row)
    source = write_tables(spark, out_dir, flights.where("tail_number = 'N1'"))
    assert [tuple(r) for r in delay_propagation_by_airline(spark, source).collect()] == [("A0", 2, 1, 0, 0.5)]
