"""Operational delay analytics over the flights.

Every job aggregates first and works on the aggregate afterwards: lookups,
windows, rollups and rankings run on one row per group, not per flight. Spark
aggregates partially in each task before the shuffle, so a hot carrier or hub
airport costs one row per task, never a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.clock import clock_hour
from martkit.functions.geo import great_circle_miles
from martkit.operators.star import lookup, maybe_broadcast
from martkit.plans.measures import flight_date, is_completed, is_not_cancelled, ratio
from martkit.plans.tables import DELAY_CAUSES, sources


def _flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return sources(spark, source_dir).flights()


def _dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights with a real calendar date, as ``flight_date``."""
    return _flights(spark, source_dir).withColumn("flight_date", flight_date()).where(
        F.col("flight_date").isNotNull())


def _late_arrival() -> F.Column:
    return is_completed() & (F.col("arrival_delay") >= 15)


def airline_monthly_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time arrival performance per carrier code and month."""
    f = _dated(spark, source_dir)
    done = is_completed()
    out = f.groupBy("airline", F.month("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("diverted") == 1).alias("diverted"),
        F.count_if(done).alias("completed"),
        F.count_if(done & (F.col("arrival_delay") < 15)).alias("on_time"),
    )
    return out.withColumn("on_time_rate", ratio(F.col("on_time"), F.col("completed")))


def cancellation_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellations per carrier code and reason, with their share of the
    carrier's flights. One aggregation; the carrier total is a window over the
    aggregated rows."""
    f = _flights(spark, source_dir)
    is_cancelled = F.coalesce(F.col("cancelled") == 1, F.lit(False))
    counts = f.groupBy("airline", is_cancelled.alias("is_cancelled"),
                       F.when(is_cancelled, F.col("cancellation_reason")).alias("cancellation_reason")
                       ).agg(F.count(F.lit(1)).alias("n"))
    carrier_total = F.sum("n").over(Window.partitionBy("airline"))
    return (counts.withColumn("all_flights", carrier_total).where("is_cancelled")
            .select("airline", "cancellation_reason", F.col("n").alias("cancelled_flights"),
                    ratio(F.col("n"), F.col("all_flights")).alias("cancellation_rate")))


def delay_cause_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier (every carrier-list row), the share of attributed delay
    minutes owed to each cause."""
    src = sources(spark, source_dir)
    per_code = src.flights().where(F.col("airline").isNotNull()).groupBy("airline").agg(
        *[F.sum(c).alias(c) for c in DELAY_CAUSES])
    joined = src.airlines().join(per_code.withColumnRenamed("airline", "code"),
                                 F.col("iata_code") == F.col("code"), "left")
    sums = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in DELAY_CAUSES}
    total = sums[DELAY_CAUSES[0]]
    for c in DELAY_CAUSES[1:]:
        total = total + sums[c]
    short = {"air_system_delay": "share_air_system", "security_delay": "share_security",
             "airline_delay": "share_airline", "late_aircraft_delay": "share_late_aircraft",
             "weather_delay": "share_weather"}
    return joined.select("iata_code", "airline", total.alias("total_cause_minutes"),
                         *[ratio(sums[c], total).alias(short[c]) for c in DELAY_CAUSES])


def _route_stats(f: DataFrame) -> DataFrame:
    done = is_completed()
    return f.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(done).alias("completed"),
        F.avg(F.when(done, F.col("arrival_delay"))).alias("mean_arrival_delay"),
        F.avg(F.when(is_not_cancelled(), F.col("departure_delay"))).alias("mean_departure_delay"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
    )


def route_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per directed route: flights, completed flights, mean delays and distances."""
    return _route_stats(_flights(spark, source_dir))


def top_delayed_routes(spark: SparkSession, source_dir: str, k: int = 10,
                       min_completed: int = 50) -> DataFrame:
    """The ``k`` routes with the worst mean arrival delay among routes with at
    least ``min_completed`` completed flights. Only ``k`` rows per task reach
    the final merge."""
    f = _flights(spark, source_dir)
    done = is_completed()
    routes = f.where(done).groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("completed"), F.avg("arrival_delay").alias("mean_arrival_delay"))
    order = [F.col("mean_arrival_delay").desc(), F.col("origin_airport").asc(),
             F.col("destination_airport").asc()]
    top = routes.where(F.col("completed") >= min_completed).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "origin_airport",
                      "destination_airport", "completed", "mean_arrival_delay")


def airport_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, cancellations and mean departure delay per origin and day."""
    f = _dated(spark, source_dir)
    return f.groupBy("origin_airport", "flight_date").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col("cancelled") == 1).alias("cancellations"),
        F.avg(F.when(is_not_cancelled(), F.col("departure_delay"))).alias("mean_departure_delay"),
    )


def busiest_airport_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports ranked by movements (departures plus arrivals), with names.

    Each flight adds one movement at each end; ties share the smallest rank.
    The ranking window runs over one row per airport code.
    """
    src = sources(spark, source_dir)
    ends = src.flights().select(F.explode(F.array("origin_airport", "destination_airport")).alias("airport_code"))
    moves = ends.where(F.col("airport_code").isNotNull()).groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("movements"))
    named = lookup(moves, src.airports(), "airport_code", "iata_code", columns=["airport"])
    rank = F.rank().over(Window.orderBy(F.col("movements").desc()))
    return named.select("airport_code", "airport", "movements", rank.cast("int").alias("rank"))


def delay_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights and arrival delay minutes at four levels: (carrier, month,
    origin) = 3, (carrier, month) = 2, carrier = 1, grand total = 0.

    The finest level is aggregated first; the rollup expands only those rows.
    """
    f = _dated(spark, source_dir).withColumn("month", F.month("flight_date"))
    fine = f.groupBy("airline", "month", "origin_airport").agg(
        F.count(F.lit(1)).alias("n"), F.sum("arrival_delay").alias("d"))
    level = 3 - F.grouping("airline") - F.grouping("month") - F.grouping("origin_airport")
    rolled = fine.rollup("airline", "month", "origin_airport").agg(
        level.cast("int").alias("level"), F.sum("n").alias("flights"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("total_arrival_delay"))
    return rolled.select("airline", "month", "origin_airport", "level", "flights", "total_arrival_delay")


def delay_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, weather and arrival delay for every (carrier, origin state)
    combination with all subtotals. Flights are aggregated per (carrier, origin
    code) before the state lookup and the cube."""
    src = sources(spark, source_dir)
    fine = src.flights().groupBy("airline", "origin_airport").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weather_delay").alias("w"), F.sum("arrival_delay").alias("a"))
    stated = lookup(fine, src.airports(), "origin_airport", "iata_code", columns=["state"])
    cubed = stated.cube("airline", "state").agg(
        (F.grouping("airline") == 1).alias("airline_all"), (F.grouping("state") == 1).alias("state_all"),
        F.sum("n").alias("flights"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("total_weather_delay"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("total_arrival_delay"))
    return cubed.select("airline", "state", "airline_all", "state_all", "flights", "total_weather_delay",
                        "total_arrival_delay")


def monthly_cause_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier and delay cause, the minutes of each calendar month as
    columns m01..m12."""
    f = _dated(spark, source_dir).withColumn("month", F.month("flight_date"))
    monthly = f.groupBy("airline", "month").agg(*[F.sum(c).alias(c) for c in DELAY_CAUSES])
    long = monthly.select("airline", "month", F.explode(F.array(*[
        F.struct(F.lit(c).alias("cause"), F.col(c).alias("minutes")) for c in DELAY_CAUSES])).alias("r")
    ).select("airline", "month", "r.*")
    return long.groupBy("airline", "cause").agg(*[
        F.coalesce(F.sum(F.when(F.col("month") == m, F.col("minutes"))), F.lit(0)).cast("bigint")
        .alias(f"m{m:02d}") for m in range(1, 13)])


def rolling_7day_airline_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier and day, the mean arrival delay of completed flights over the
    seven calendar days ending that day. The window runs over one row per
    (carrier, day)."""
    f = _dated(spark, source_dir)
    done = is_completed()
    daily = f.groupBy("airline", "flight_date").agg(
        F.count_if(done).alias("day_completed"),
        F.sum(F.when(done, F.col("arrival_delay"))).alias("day_delay"))
    w = Window.partitionBy("airline").orderBy(F.unix_date("flight_date")).rangeBetween(-6, 0)
    win_n, win_d = F.sum("day_completed").over(w), F.sum("day_delay").over(w)
    return daily.select("airline", "flight_date", "day_completed", win_n.alias("window_completed"),
                        ratio(win_d, win_n).alias("rolling_mean_arrival_delay"))


def hourly_departure_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures and mean departure delay per origin and scheduled hour."""
    f = _flights(spark, source_dir).where(F.col("scheduled_departure").isNotNull())
    return f.groupBy("origin_airport", clock_hour("scheduled_departure").alias("hour")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg(F.when(is_not_cancelled(), F.col("departure_delay"))).alias("mean_departure_delay"))


def taxi_time_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean taxi-out at each origin and taxi-in at each destination, in one
    scan: each flight contributes an origin entry and a destination entry."""
    f = _flights(spark, source_dir)
    ends = f.select(F.explode(F.array(
        F.struct(F.col("origin_airport").alias("airport_code"), F.col("taxi_out").alias("t_out"),
                 F.lit(None).cast("int").alias("t_in")),
        F.struct(F.col("destination_airport").alias("airport_code"), F.lit(None).cast("int").alias("t_out"),
                 F.col("taxi_in").alias("t_in")))).alias("e")).select("e.*")
    return ends.where(F.col("airport_code").isNotNull()).groupBy("airport_code").agg(
        F.count("t_out").alias("taxi_out_count"), F.avg("t_out").alias("mean_taxi_out"),
        F.count("t_in").alias("taxi_in_count"), F.avg("t_in").alias("mean_taxi_in"))


def state_delay_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, completion, mean arrival delay and cause minutes per origin
    state (aggregated per origin code before the state lookup)."""
    src = sources(spark, source_dir)
    done = is_completed()
    cause_sum = F.aggregate(F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in DELAY_CAUSES]),
                            F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    per_code = src.flights().groupBy("origin_airport").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(done).alias("c"),
        F.sum(F.when(done, F.col("arrival_delay"))).alias("d"), F.sum(cause_sum).alias("m"))
    stated = lookup(per_code, src.airports(), "origin_airport", "iata_code", columns=["state"])
    out = stated.groupBy("state").agg(F.sum("n").alias("flights"), F.sum("c").alias("completed"),
                                      F.sum("d").alias("d"), F.coalesce(F.sum("m"), F.lit(0)).alias("m"))
    return out.select("state", "flights", "completed", ratio(F.col("d"), F.col("completed")).alias(
        "mean_arrival_delay"), F.col("m").cast("bigint").alias("total_cause_minutes"))


def day_of_week_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean arrival delay and late share of completed flights per carrier and
    day of week."""
    f = _flights(spark, source_dir).where(is_completed())
    return f.groupBy("airline", "day_of_week").agg(
        F.count(F.lit(1)).alias("completed"), F.avg("arrival_delay").alias("mean_arrival_delay"),
        F.avg((F.col("arrival_delay") >= 15).cast("double")).alias("late_share"))


def multi_leg_flight_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: daily flight numbers, those flown from two or more origins,
    and the most origins of one daily flight number."""
    f = _dated(spark, source_dir)
    legs = f.groupBy("airline", "flight_number", "flight_date").agg(
        F.count_distinct("origin_airport").alias("origins"))
    return legs.groupBy("airline").agg(
        F.count(F.lit(1)).alias("numbered_flights"),
        F.count_if(F.col("origins") >= 2).alias("multi_leg"),
        F.max("origins").cast("int").alias("max_origins"))


def carrier_share_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per origin airport: departures, carriers, the dominant carrier (ties to
    the smallest code) and its share of departures."""
    f = _flights(spark, source_dir)
    per_pair = f.groupBy("origin_airport", "airline").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("airline").isNotNull(),
                        F.struct((-F.col("n")).alias("neg_n"), F.col("airline").alias("code"))))
    out = per_pair.groupBy("origin_airport").agg(
        F.sum("n").alias("departures"), F.count("airline").alias("carriers"), best.alias("best"))
    return out.select("origin_airport", "departures", "carriers", F.col("best.code").alias("top_airline"),
                      ratio(-F.col("best.neg_n"), F.col("departures")).alias("top_share"))


def airline_league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers ranked by on-time arrival rate (dense rank, best first)."""
    src = sources(spark, source_dir)
    done = src.flights().where(is_completed() & F.col("airline").isNotNull())
    per_code = done.groupBy(F.col("airline").alias("code")).agg(
        F.count(F.lit(1)).alias("completed"), F.count_if(F.col("arrival_delay") < 15).alias("on_time"))
    joined = src.airlines().join(per_code, F.col("iata_code") == F.col("code"), "inner")
    rate = ratio(F.col("on_time"), F.col("completed"))
    ranked = joined.withColumn("on_time_rate", rate)
    return ranked.select("iata_code", "airline", "completed", "on_time_rate",
                         F.dense_rank().over(Window.orderBy(F.col("on_time_rate").desc())).cast("int")
                         .alias("league_rank"))


def monthly_volume_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier and calendar month: flights, the previous calendar month's
    flights (NULL when that month has none) and the relative change."""
    f = _dated(spark, source_dir)
    monthly = f.groupBy("airline", F.year("flight_date").alias("year"), F.month("flight_date").alias("month")
                        ).agg(F.count(F.lit(1)).alias("flights"))
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("airline").orderBy(idx)
    prev = F.when(F.lag(idx).over(w) == idx - 1, F.lag("flights").over(w))
    out = monthly.withColumn("previous_flights", prev)
    return out.select("airline", "year", "month", "flights", "previous_flights",
                      ratio(F.col("flights") - F.col("previous_flights"), F.col("previous_flights"))
                      .alias("change_ratio"))


def delay_histogram(spark: SparkSession, source_dir: str, width: int = 15, cap: int = 180) -> DataFrame:
    """Completed flights per carrier in ``width``-minute arrival delay buckets,
    the last bucket holding every delay of ``cap`` minutes or more."""
    f = _flights(spark, source_dir).where(is_completed())
    bucket = F.least(F.floor(F.col("arrival_delay") / width) * width, F.lit(cap)).cast("int")
    return f.groupBy("airline", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("flights"))


def aircraft_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per aircraft and month: legs flown, airborne minutes and miles."""
    f = _dated(spark, source_dir).where(F.col("tail_number").isNotNull()
                                        & ~F.coalesce(F.col("cancelled") == 1, F.lit(False)))
    return f.groupBy("tail_number", F.month("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.coalesce(F.sum("air_time"), F.lit(0)).cast("bigint").alias("air_minutes"),
        F.sum("distance").cast("bigint").alias("miles"))


def distance_vs_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route with known coordinates at both ends: reported distances and
    the great-circle distance between the airports."""
    src = sources(spark, source_dir)
    routes = src.flights().groupBy("origin_airport", "destination_airport").agg(
        F.min("distance").alias("reported_min"), F.max("distance").alias("reported_max"))
    located = src.airports().where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    o = maybe_broadcast(located.select(F.col("iata_code").alias("o_code"), F.col("latitude").alias("o_lat"),
                                       F.col("longitude").alias("o_lon")))
    d = maybe_broadcast(located.select(F.col("iata_code").alias("d_code"), F.col("latitude").alias("d_lat"),
                                       F.col("longitude").alias("d_lon")))
    joined = (routes.join(o, F.col("origin_airport") == F.col("o_code"))
              .join(d, F.col("destination_airport") == F.col("d_code")))
    gc = great_circle_miles(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon"))
    out = joined.withColumn("great_circle_miles", gc)
    return out.select("origin_airport", "destination_airport", "reported_min", "reported_max",
                      "great_circle_miles",
                      ratio(F.col("reported_max"), F.col("great_circle_miles")).alias("ratio"))
