"""Models: held-out accuracy and well-formed outputs on the small data sets."""

import datetime as dt
import math

from pyspark.sql import Observation
from pyspark.sql import functions as F

from martkit.plans import models
from martkit.plans.history import current_reports
from tests.flights import made_up_flights


def test_classifier_ranks_late_flights_of_held_out_months_first(spark, data_root):
    source = f"{data_root}/sf0.1"
    scored = models.arrival_delay_classifier(spark, source)
    assert scored.columns == ["flight_id", "late", "probability"]
    assert models.held_out_auc(scored) >= 0.65
    months = scored.join(spark.read.parquet(f"{source}/daily_flights.parquet").select("flight_id", "month").distinct(), "flight_id")
    assert {r[0] for r in months.select("month").distinct().collect()} == {11, 12}
    assert scored.select("flight_id").distinct().count() == scored.count()


def test_classifier_without_earlier_flights_is_undecided(spark, data_root):
    flights = current_reports(spark.read.parquet(f"{data_root}/sf0.001/daily_flights.parquet")).where("month in (5, 6)")
    assert {r["probability"] for r in models.late_probabilities(flights).collect()} == {0.5}
    assert models.late_probabilities(flights.limit(0)).count() == 0


def test_classifier_scores_rows_made_once(spark):
    reports = made_up_flights(spark, 600).withColumns({
        "flight_id": F.monotonically_increasing_id(), "report_id": F.lit(1), "load_date": F.lit(dt.date(2024, 1, 1))})
    flights = current_reports(reports)
    plan = models.late_probabilities(flights)._jdf.queryExecution().executedPlan().toString()
    assert "max_by" not in plan


def test_cancellation_probabilities_cover_every_dated_flight(spark, data_root):
    source = f"{data_root}/sf0.001"
    risk = models.cancellation_risk_model(spark, source)
    stats = risk.agg(F.min("cancel_probability"), F.max("cancel_probability"), F.count(F.lit(1))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    dated = spark.read.parquet(f"{source}/flights.parquet").where(
        "make_date(year, month, day) IS NOT NULL AND cancelled IS NOT NULL")
    assert stats[2] > 0.99 * dated.count()


def test_models_score_in_a_session_that_observed_a_write(spark, data_root):
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == 5
    source = f"{data_root}/sf0.001"
    assert models.cancellation_risk_model(spark, source).toPandas()["cancel_probability"].between(0, 1).all()
    assert len(models.arrival_delay_classifier(spark, source).collect()) > 0


def test_forecast_starts_after_the_tables_last_day_and_skips_idle_airports(spark):
    days = [("AAA", dt.date(2024, 3, 1) + dt.timedelta(i), float(i % 7)) for i in range(60)]
    daily = spark.createDataFrame([*days, ("OLD", dt.date(2024, 3, 1), 3.0)], "origin_airport string, flight_date date, mean_delay double")
    got = models.forecast_next_week(daily).collect()
    assert {r["airport_code"] for r in got} == {"AAA"}
    assert min(r["forecast_date"] for r in got) == max(d for _, d, _ in days) + dt.timedelta(1)
    # A purely weekly pattern is forecast exactly, up to the uneven number of weekdays.
    truth = {d: v for _, d, v in days}
    assert all(abs(r["forecast_mean_departure_delay"] - truth[r["forecast_date"] - dt.timedelta(7)]) < 0.2 for r in got)


def test_clusters_cover_every_origin(spark, data_root):
    source = f"{data_root}/sf0.001"
    clusters = models.airport_delay_clusters(spark, source, k=4)
    origins = spark.read.parquet(f"{source}/flights.parquet").select("origin_airport").distinct().count()
    assert clusters.count() == origins
    assert {r[0] for r in clusters.select("cluster").distinct().collect()} <= set(range(4))


def test_forecast_stays_near_a_flat_mean_on_a_held_out_week(spark, data_root):
    flights = spark.read.parquet(f"{data_root}/sf0.01/flights.parquet")
    daily = models.daily_departure_delay(flights)
    cut = daily.agg(F.max("flight_date")).first()[0]
    history = daily.where(F.datediff(F.lit(cut), "flight_date") >= 7)
    actual = daily.where(F.datediff(F.lit(cut), "flight_date") < 7)
    fc = models.forecast_next_week(history).withColumnRenamed("forecast_date", "flight_date") \
        .withColumnRenamed("airport_code", "origin_airport")
    joined = actual.join(fc, ["origin_airport", "flight_date"])
    flat = history.groupBy("origin_airport").agg(F.avg("mean_delay").alias("flat"))
    errs = joined.join(flat, "origin_airport").agg(
        F.avg(F.abs(F.col("forecast_mean_departure_delay") - F.col("mean_delay"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("mean_delay"))).alias("flat")).first()
    assert math.isfinite(errs["model"]) and errs["model"] <= 1.25 * errs["flat"]
