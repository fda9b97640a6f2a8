"""Interval joins, matching by lengths, marts as of a date and stored checks on small tables."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from martkit.operators.alignment import match_by_lengths
from martkit.operators.intervals import pairs_within
from martkit.operators.stored_checks import running_report
from martkit.plans import airport_ids, catch_up, checks
from martkit.plans.measures import flight_date
from martkit.plans.tables import sources
from tests import oracle


@pytest.mark.parametrize("least, most", [(0, 0), (45, 180), (-30, 10)])
def test_pairs_within_equal_all_pairs_compared(spark, least, most):
    rng = random.Random(most)
    left = [(rng.choice(["A", "B", None]), rng.choice([None, *range(-300, 900)]), i) for i in range(150)]
    right = [(rng.choice(["A", "B", None]), rng.choice([None, *range(-300, 900)]), i) for i in range(150)]
    got = pairs_within(spark.createDataFrame(left, "k string, a long, i int"), spark.createDataFrame(right, "k string, b long, j int"),
                       ["k"], "a", "b", least, most).select("i", "j").collect()
    expected = [(i, j) for k, a, i in left for m, b, j in right
                if k and k == m and a is not None and b is not None and least <= b - a <= most]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_connections_never_pair_all_flights_of_an_airport(spark, data_root):
    from martkit.plans.connections import missed_connections

    plan = missed_connections(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("__bucket" in line for line in joins)


# ---------------------------------------------------------------- numeric airport ids


def network(seed: int, places: int = 30, routes: int = 120) -> dict:
    """A made-up network: length by pair of places."""
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample([f"P{i:02}" for i in range(places)], 2))) for _ in range(routes)}
    return {pair: rng.randint(100, 400) for pair in sorted(pairs)}


def test_hidden_names_are_found_by_edge_lengths(spark):
    lengths = network(1)
    hidden = {f"P{i:02}": str(900 - i) for i in range(30)}
    named = spark.createDataFrame([(*pair, n) for pair, n in lengths.items()], "place string, to string, length int")
    some = [(hidden[a], hidden[b], n) for i, ((a, b), n) in enumerate(lengths.items()) if i % 4]
    got = match_by_lengths(spark.createDataFrame(some, "node string, other string, length int"), named).collect()
    assert len(got) >= 25 and all(hidden[r["place"]] == r["node"] for r in got)


def test_an_id_that_fits_two_airports_stays_open(spark):
    # X and Y have routes of the same lengths to A and B, so nothing tells 1 which it is.
    named = spark.createDataFrame([("A", "X", 10), ("B", "X", 20), ("A", "Y", 10), ("B", "Y", 20), ("A", "B", 30), ("A", "C", 40)],
                                  "place string, to string, length int")
    unnamed = spark.createDataFrame([("1", "A", 10), ("1", "B", 20), ("2", "A", 40), ("2", "1", 99)], "node string, other string, length int")
    known = spark.createDataFrame([("1",), ("2",)], "node string")
    assert [tuple(r) for r in match_by_lengths(unnamed, named, well_known=known).collect()] == [("2", "C", 1)]
    assert match_by_lengths(unnamed, named).count() == 0


def test_matched_ids_keep_to_reported_distances(spark, data_root, out_dir):
    source = f"{data_root}/sf0.1"
    codes = airport_ids.numeric_airport_codes(spark, source, out_dir)
    rows = codes.collect()
    mapped = [r["iata_code"] for r in rows if r["iata_code"]]
    assert len(set(mapped)) == len(mapped) and all(r["iata_code"] for r in rows if r["flight_rows"] >= 30)
    con = oracle.duck(source)
    con.execute(f"CREATE VIEW coded AS SELECT * FROM read_parquet('{out_dir}/flights/*.parquet')")
    assert con.execute("SELECT (SELECT count(*) FROM coded) = (SELECT count(*) FROM flights)").fetchone()[0]
    same, all_rows = con.execute("""
        WITH known AS (SELECT DISTINCT origin_airport o, destination_airport d, distance FROM flights WHERE origin_airport ~ '^[A-Z]')
        SELECT count(*) FILTER (WHERE EXISTS (SELECT 1 FROM known k WHERE k.o = c.origin_airport AND k.d = c.destination_airport
                                              AND k.distance = c.distance)), count(*)
        FROM coded c SEMI JOIN known k ON k.o = c.origin_airport AND k.d = c.destination_airport WHERE month = 10""").fetchone()
    assert all_rows > 1000 and same >= 0.99 * all_rows


# ---------------------------------------------------------------- marts as of a date


def test_a_date_gives_the_same_mart_alone_and_in_a_range(spark, data_root, out_dir):
    source = f"{data_root}/sf0.001"
    src = sources(spark, source).daily()
    tables = (src.flights(), src.airlines(), src.airports())
    alone = catch_up.marts_as_of(*tables, "2024-07-02", "2024-07-02").collect()
    ranged = catch_up.marts_as_of(*tables, "2024-06-20", "2024-07-09").where("run_date = '2024-07-02'").collect()
    assert oracle.mismatch(alone, ranged) is None
    catch_up.catch_up_marts(spark, source, "2024-07-01", "2024-07-02", out_dir)
    before = spark.read.parquet(f"{out_dir}/Data Mart/OriginAirport_20240701").collect()
    catch_up.catch_up_marts(spark, source, "2024-07-02", "2024-07-03", out_dir)
    assert sorted(os.listdir(f"{out_dir}/Data Mart")) == [f"OriginAirport_2024070{day}" for day in (1, 2, 3)]
    assert spark.read.parquet(f"{out_dir}/Data Mart/OriginAirport_20240701").collect() == before
    assert oracle.mismatch(spark.read.parquet(f"{out_dir}/Data Mart/OriginAirport_20240702").collect(), alone) is None


def test_a_correction_moves_figures_from_its_load_on(spark):
    causes = dict.fromkeys(("air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay"))
    day = dt.date(2024, 1, 1)
    rows = [(1, 1, day, "AA", "X", 5), (2, 1, day + dt.timedelta(2), "AA", "Y", 7), (3, 2, day + dt.timedelta(1), "AA", "X", None)]
    reports = spark.createDataFrame(rows, "report_id long, flight_id long, load_date date, airline string, origin_airport string, weather_delay int")
    for cause in causes:
        reports = reports.withColumn(cause, F.lit(None).cast("int"))
    changes = catch_up.daily_changes(reports, day, day + dt.timedelta(3))
    got = {(r["run_date"].day, r["origin_airport"]): (r["flights"], r["weather_delay"])
           for r in catch_up.totals_by_date(changes, day, day + dt.timedelta(3)).collect()}
    assert got == {(1, "X"): (1, 5), (2, "X"): (2, 5), (3, "X"): (1, 0), (3, "Y"): (1, 7), (4, "X"): (1, 0), (4, "Y"): (1, 7)}


# ---------------------------------------------------------------- stored checks


def test_loads_checked_one_by_one_give_the_report_of_a_full_run(spark, data_root, out_dir):
    src = sources(spark, f"{data_root}/odd")
    flights, lists = src.flights(), (src.airlines(), src.airports())
    checks.gate_loads(flights, *lists, f"{out_dir}/whole")
    whole = running_report(spark, f"{out_dir}/whole").collect()
    parts = [flights.where(flight_date() < "2024-06-01"), flights.where(flight_date() >= "2024-06-01"), flights.where(flight_date().isNull())]
    # Some loads are checked more than once, at first with rows missing.
    for part in [parts[1], parts[0].limit(5), parts[0], parts[2], parts[0]]:
        checks.gate_loads(part, *lists, f"{out_dir}/parts")
    assert oracle.mismatch(running_report(spark, f"{out_dir}/parts").collect(), whole) is None
    suite = {r["position"]: r for r in checks.run_source_suite(flights, *lists).collect()}
    last = [r for r in whole if r["load_date"] is None]
    assert len(last) == 3
    for r in last:
        assert all(r[c] == suite[r["position"]][c] for c in ("row_count", "unexpected_count", "success", "sample"))
