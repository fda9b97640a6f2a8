"""The gated daily publish on small made-up sources."""

import os

import pytest

from martkit.operators.quality import CheckFailed
from martkit.plans import storage
from martkit.plans.checks import run_result_suite
from martkit.plans.storage import published_layout, read_dimension, validated_publish
from martkit.plans.tables import AIRLINE_SCHEMA, AIRPORT_SCHEMA, FACT_SCHEMA, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from martkit.plans.warehouse import DIMENSION_NAME, FACT_NAME, PublishLayout, build_fact, read_published
from martkit.sinks import write_snapshot
from martkit.sinks.releases import new_version, release, released
from martkit.sources import SnapshotMissing


def flight(airline, origin, dest, year=2024, month=1, day=1, **kw):
    row = dict.fromkeys(FLIGHT_COLUMNS)
    row.update(year=year, month=month, day=day, day_of_week=1, airline=airline, flight_number=10,
               origin_airport=origin, destination_airport=dest, scheduled_departure=900,
               scheduled_arrival=1100, distance=300, diverted=0, cancelled=0, **kw)
    return tuple(row[c] for c in FLIGHT_COLUMNS)


@pytest.fixture
def tables(spark):
    # Made-up carriers, airports and flights.
    airlines = spark.createDataFrame([("AA", "Alpha Air"), ("BB", "Beta Air")], AIRLINE_SCHEMA)
    airports = spark.createDataFrame([("AAA", "First Field", "Town", "ST", "USA", None, None),
                                      ("BBB", "Second/Field", "City", "SC", "USA", None, None)], AIRPORT_SCHEMA)
    flights = spark.createDataFrame([flight("AA", "AAA", "BBB", weather_delay=5),
                                     flight("AA", "BBB", "AAA", tail_number=" n1"),
                                     flight("BB", "AAA", "BBB", month=None, airline_delay=7)], FLIGHT_SCHEMA)
    return flights, airlines, airports


def test_clean_sources_publish_six_outputs(spark, tables, out_dir):
    flights, airlines, airports = tables
    report = validated_publish(spark, flights, airlines, airports, out_dir, "2024-01-05",
                               expected_fact_rows=3, expected_dimension_rows=2).collect()
    assert [r["position"] for r in report] == list(range(1, 15)) and all(r["success"] for r in report)
    layout = published_layout(spark, out_dir, "2024-01-05")
    published = sorted(os.listdir(layout.parquet_root)) + sorted(os.listdir(layout.csv_root))
    assert published == ["AirportsDim_20240105", "Data Mart", "FlightsAirlinesFact_20240105",
                         "AirportsDim_20240105", "FlightsAirlinesFact_20240105"]
    assert sorted(os.listdir(f"{layout.parquet_root}/Data Mart")) == ["DestinationAirport_20240105",
                                                                  "OriginAirport_20240105"]
    assert read_dimension(spark, out_dir, "2024-01-05").count() == 2


def test_failed_source_check_writes_nothing_and_keeps_earlier_outputs(spark, tables, out_dir):
    flights, airlines, airports = tables
    validated_publish(spark, flights, airlines, airports, out_dir, "2024-01-05", 3, 2)
    orphan = flights.unionByName(spark.createDataFrame([flight("ZZ", "AAA", "QQQ")], FLIGHT_SCHEMA))
    report = validated_publish(spark, orphan, airlines, airports, out_dir, "2024-01-06", raise_on_failure=False)
    rows = report.collect()
    assert len(rows) == 7 and [r["success"] for r in rows][4:] == [False, True, False]
    assert os.listdir(f"{out_dir}/releases") == ["20240105"] and len(os.listdir(f"{out_dir}/versions")) == 1
    assert read_dimension(spark, out_dir, "2024-01-05").count() == 2
    with pytest.raises(CheckFailed):
        validated_publish(spark, orphan, airlines, airports, out_dir, "2024-01-06")


def test_repeated_carrier_code_stops_the_run(spark, tables, out_dir):
    flights, airlines, airports = tables
    twice = airlines.unionByName(spark.createDataFrame([("AA", "Alpha Renamed")], AIRLINE_SCHEMA))
    rows = validated_publish(spark, flights, twice, airports, out_dir, "2024-01-05", raise_on_failure=False).collect()
    assert [r["position"] for r in rows] == list(range(1, 8)) and all(r["success"] for r in rows)
    assert os.listdir(out_dir) == []
    with pytest.raises(CheckFailed, match="airlines.iata_code"):
        validated_publish(spark, flights, twice, airports, out_dir, "2024-01-05")


def test_failure_during_a_rerun_keeps_the_earlier_copy(spark, tables, out_dir, monkeypatch):
    flights, airlines, airports = tables
    validated_publish(spark, flights, airlines, airports, out_dir, "2024-01-05")

    def stop(*_):
        raise OSError("made-up failure while writing a mart")

    monkeypatch.setattr(storage, "publish_mart", stop)
    with pytest.raises(OSError, match="made-up"):
        validated_publish(spark, flights.limit(1), airlines.limit(1), airports, out_dir, "2024-01-05")
    layout = published_layout(spark, out_dir, "2024-01-05")
    assert read_published(spark, layout, FACT_NAME, "2024-01-05", FACT_SCHEMA).count() == 3


def test_result_checks_follow_the_files_own_header(spark, tables, out_dir):
    flights, airlines, airports = tables
    layout = PublishLayout.under(out_dir)
    write_snapshot(build_fact(flights, airlines).drop("flight_number"), layout.csv_root, FACT_NAME, "2024-01-05", fmt="csv")
    write_snapshot(airports.drop("city"), layout.csv_root, DIMENSION_NAME, "2024-01-05", fmt="csv")
    rows = run_result_suite(spark, layout.csv_root, "2024-01-05", 3, 2).collect()
    assert [r["position"] for r in rows if not r["success"]] == [1, 2]


def test_wrong_dimension_count_fails_the_result_checks(spark, tables, out_dir):
    flights, airlines, airports = tables
    rows = validated_publish(spark, flights, airlines, airports, out_dir, "2024-01-07", 3, 3,
                             raise_on_failure=False).collect()
    assert len(rows) == 14 and rows[13]["success"] is False and rows[13]["row_count"] == 2
    with pytest.raises(SnapshotMissing):
        published_layout(spark, out_dir, "20240107")


def test_carrier_without_flights_passes_sources_but_fails_results(spark, tables, out_dir):
    flights, airlines, airports = tables
    idle = airlines.unionByName(spark.createDataFrame([("CC", "Idle Air")], AIRLINE_SCHEMA))
    rows = validated_publish(spark, flights, idle, airports, out_dir, "2024-01-08", 4, 2,
                             raise_on_failure=False).collect()
    assert all(r["success"] for r in rows[:7])
    assert (rows[8]["check_name"], rows[8]["success"], rows[8]["unexpected_count"]) == ("not_null", False, 1)
    with pytest.raises(SnapshotMissing):
        published_layout(spark, out_dir, "20240108")


def test_same_date_rerun_replaces_only_that_date(spark, tables, out_dir):
    from martkit.plans.tables import FACT_SCHEMA
    from martkit.sources import read_snapshot

    flights, airlines, airports = tables
    validated_publish(spark, flights, airlines, airports, out_dir, "2024-02-01", 3, 2)
    validated_publish(spark, flights, airlines, airports, out_dir, "2024-02-02", 3, 2)
    fewer = flights.where("airline = 'AA'")
    validated_publish(spark, fewer, airlines.where("iata_code = 'AA'"), airports, out_dir, "2024-02-01", 2, 2)
    day1 = read_snapshot(spark, published_layout(spark, out_dir, "2024-02-01").parquet_root, "FlightsAirlinesFact", "2024-02-01", FACT_SCHEMA, fmt="parquet")
    day2 = read_snapshot(spark, published_layout(spark, out_dir, "2024-02-02").csv_root, "FlightsAirlinesFact", "2024-02-02", FACT_SCHEMA)
    assert day1.count() == 2 and day2.count() == 3


def test_a_release_is_one_step_and_leaves_other_dates_alone(spark, out_dir):
    first, other, second = (new_version(out_dir, day) for day in ("2024-03-01", "2024-03-02", "20240301"))
    release(spark, out_dir, "2024-03-01", first)
    release(spark, out_dir, "2024-03-02", other)
    assert released(spark, out_dir, "2024-03-01") == first  # the second version isn't released yet
    release(spark, out_dir, "2024-03-01", second)
    assert (released(spark, out_dir, "2024-03-01"), released(spark, out_dir, "2024-03-02")) == (second, other)


def test_given_daily_tables_are_published(spark, data_root, out_dir):
    report = storage.validated_daily_publish(spark, f"{data_root}/sf0.001", "2024-12-31", output_root=out_dir).collect()
    assert [r["position"] for r in report] == list(range(1, 15)) and all(r["success"] for r in report)
    totals = storage.output_totals(spark, published_layout(spark, out_dir, "2024-12-31"), "2024-12-31").collect()
    assert len(totals) == 6 and len({r["minutes"] for r in totals if r["output"] != "airport_dimension"}) == 1


def test_a_stop_while_republishing_keeps_all_old_outputs(spark, data_root, out_dir, monkeypatch):
    from martkit.plans.tables import sources

    src = sources(spark, f"{data_root}/sf0.001").daily()
    tables = (src.flights(), src.airlines(), src.airports())

    def publish(known_on: str):
        return storage.publish_as_known(spark, *tables, out_dir, "2024-07-01", known_on)

    def found():
        return storage.output_totals(spark, published_layout(spark, out_dir, "2024-07-01"), "2024-07-01").collect()

    publish("2024-06-01")
    old = found()
    for step in ("publish_dimension", "publish_marts", "release"):
        def stop(*_):
            raise OSError(f"made-up failure in {step}")

        with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up"):
            patched.setattr(storage, step, stop)
            publish("2024-12-31")
        assert found() == old
    publish("2024-12-31")
    assert found() != old
