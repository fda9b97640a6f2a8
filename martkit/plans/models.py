"""Predictive and descriptive models of delays, trained with Spark ML.

Features are aggregated or derived with DataFrame expressions; the estimators
(k-means, logistic regression) train on the executors. Categorical codes are
indexed with an extra bucket for codes not seen in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.clock import clock_hour
from martkit.operators.star import lookup
from martkit.plans.history import current_reports
from martkit.plans.measures import flight_date, is_completed, is_not_cancelled, ratio
from martkit.plans.tables import DELAY_CAUSES, sources
from martkit.runtime import ensure_checkpoint_dir, new_run_dir

# Scheduled hours are grouped into six blocks of four hours for delay profiles.
HOUR_BLOCKS = 6
# What the classifier reads of a flight's record.
SCORED_COLUMNS = [
    "flight_id", "year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
    "scheduled_departure", "distance", "diverted", "cancelled", "arrival_delay"]


def airport_delay_profiles(flights: DataFrame) -> DataFrame:
    """Per origin airport: flights, cancellation rate, the share of each delay
    cause in its cause minutes and the mean departure delay per four-hour block
    of scheduled departure (the airport's overall mean where a block is empty)."""
    block = F.floor(clock_hour("scheduled_departure") / (24 // HOUR_BLOCKS))
    flown = is_not_cancelled()
    aggs = [F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("cancelled") == 1).alias("cancellations"),
            F.avg(F.when(flown, F.col("departure_delay"))).alias("mean_departure_delay")]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).alias(f"m_{c}") for c in DELAY_CAUSES]
    aggs += [F.avg(F.when(flown & (block == b), F.col("departure_delay"))).alias(f"block_{b}")
             for b in range(HOUR_BLOCKS)]
    prof = flights.where(F.col("origin_airport").isNotNull()).groupBy("origin_airport").agg(*aggs)
    total = sum((F.col(f"m_{c}") for c in DELAY_CAUSES), F.lit(0))
    overall = F.coalesce(F.col("mean_departure_delay"), F.lit(0.0))
    return prof.select(
        F.col("origin_airport").alias("airport_code"), "flights",
        ratio(F.col("cancellations"), F.col("flights")).alias("cancellation_rate"),
        overall.alias("mean_departure_delay"),
        *[F.coalesce(ratio(F.col(f"m_{c}"), total), F.lit(0.0)).alias(f"share_{c}") for c in DELAY_CAUSES],
        *[F.coalesce(F.col(f"block_{b}"), overall).alias(f"block_{b}_delay") for b in range(HOUR_BLOCKS)])


def airport_delay_clusters(spark: SparkSession, source_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Group airports with similar delay profiles (cause mix, delay by time of
    day, cancellation rate) with k-means on standardised features."""
    src = sources(spark, source_dir)
    prof = airport_delay_profiles(src.flights())
    features = (["cancellation_rate", "mean_departure_delay"] + [f"share_{c}" for c in DELAY_CAUSES]
                + [f"block_{b}_delay" for b in range(HOUR_BLOCKS)])
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(prof)
    clustered = model.transform(prof).drop("raw", "features")
    named = lookup(clustered, src.airports(), "airport_code", "iata_code", columns=["airport"])
    return named.select("airport_code", "airport", F.col("cluster").cast("int"), *clustered.columns[1:-1])


def _schedule_features(flights: DataFrame) -> DataFrame:
    """Fields known when a flight is scheduled."""
    return flights.withColumn("flight_date", flight_date()).where(F.col("flight_date").isNotNull()).select(
        "year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
        "scheduled_departure", "flight_date",
        F.coalesce(F.col("airline"), F.lit("?")).alias("f_airline"),
        F.coalesce(F.col("origin_airport"), F.lit("?")).alias("f_origin"),
        F.coalesce(F.col("destination_airport"), F.lit("?")).alias("f_destination"),
        F.coalesce(clock_hour("scheduled_departure"), F.lit(24)).cast("double").alias("f_hour"),
        F.dayofweek("flight_date").cast("double").alias("f_weekday"),
        F.month("flight_date").cast("double").alias("f_month"),
        F.coalesce(F.col("distance"), F.lit(0)).cast("double").alias("f_distance"),
        "cancelled", "arrival_delay", *[c for c in ("flight_id",) if c in flights.columns])


def _classifier(label: str) -> Pipeline:
    cats = ["f_airline", "f_origin", "f_destination"]
    return Pipeline(stages=[
        *[StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats],
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats] + ["f_hour", "f_weekday"],
                      outputCols=[f"{c}_oh" for c in cats] + ["f_hour_oh", "f_weekday_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["f_hour_oh", "f_weekday_oh", "f_distance"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=0.01, maxIter=50,
                           standardization=True),
    ])


def _fitted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """The trained pipeline as stored and loaded again. A model fresh from training
    keeps its training summary, which ties it to the session; the stored one holds
    the coefficients alone and can be sent to executors in any session."""
    path = new_run_dir(rows.sparkSession, "model")
    pipeline.fit(rows).write().save(path)
    return PipelineModel.load(path)


def late_probabilities(flights: DataFrame, held_out_months: int = 2) -> DataFrame:
    """(flight_id, late, probability) for the flights of the last calendar months that
    have any: whether each arrived 15 or more minutes late, and how likely that was.

    The model learns from the flights of earlier months and sees only what is known when
    a flight is scheduled: carrier, route, weekday, hour and distance. Without earlier
    flights every probability is one half.
    """
    features = _schedule_features(flights.where(is_completed())).withColumn("late", F.col("arrival_delay") >= 15)
    features = features.select("flight_id", "flight_date", "late", *[c for c in features.columns if c.startswith("f_")])
    # Training reads the rows many times, so they are made once.
    path = new_run_dir(flights.sparkSession, "classifier-rows")
    features.write.parquet(path)
    rows = flights.sparkSession.read.schema(features.schema).parquet(path)
    month = F.trunc("flight_date", "month")
    months = [r[0] for r in rows.select(month.alias("m")).distinct().orderBy(F.desc("m")).limit(held_out_months).collect()]
    first = F.lit(min(months, default=None)).cast("date")
    known, held_out = rows.where(F.col("flight_date") < first), rows.where(F.col("flight_date") >= first)
    if known.isEmpty():
        return held_out.select("flight_id", "late", F.lit(0.5).alias("probability"))
    model = _fitted(_classifier("label"), known.withColumn("label", F.col("late").cast("double")))
    return model.transform(held_out).select("flight_id", "late", vector_to_array("probability")[1].alias("probability"))


def arrival_delay_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each flight of the last two months was to arrive late, by its schedule."""
    reports = sources(spark, source_dir).daily().flights().select("load_date", "report_id", *SCORED_COLUMNS)
    return late_probabilities(current_reports(reports))


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``probability`` against ``late``."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="late")
    return evaluator.evaluate(scored.withColumn("late", F.col("late").cast("double")))


def cancellation_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scheduled flight's estimated probability of cancellation, from its
    carrier, route, date and scheduled hour."""
    rows = _schedule_features(sources(spark, source_dir).flights()).where(F.col("cancelled").isNotNull()).withColumn(
        "is_cancelled", (F.col("cancelled") == 1).cast("double"))
    model = _fitted(_classifier("is_cancelled"), rows)
    return model.transform(rows).select(
        "year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
        "scheduled_departure", vector_to_array("probability")[1].alias("cancel_probability"))


def daily_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay of flown (not cancelled) flights per origin and day."""
    f = flights.withColumn("flight_date", flight_date()).where(F.col("flight_date").isNotNull() & is_not_cancelled())
    return f.groupBy("origin_airport", "flight_date").agg(F.avg("departure_delay").alias("mean_delay")).where(
        F.col("mean_delay").isNotNull())


def forecast_next_week(daily: DataFrame, horizon: int = 7, recent_days: int = 28) -> DataFrame:
    """Forecast of each airport's daily mean delay for the ``horizon`` days after the
    table's last day: the mean of the last ``recent_days`` days plus the airport's
    day-of-week effect (mean deviation of that weekday from its overall mean).
    Airports without a flight in the last ``recent_days`` days have no forecast."""
    ensure_checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint()
    last_day = daily.agg(F.max("flight_date")).first()[0]
    per = Window.partitionBy("origin_airport")
    d = (daily.withColumn("last_day", F.lit(last_day).cast("date"))
         .withColumn("overall", F.avg("mean_delay").over(per))
         .withColumn("weekday", F.dayofweek("flight_date")))
    level = d.where(F.datediff("last_day", "flight_date") < recent_days).groupBy("origin_airport").agg(
        F.avg("mean_delay").alias("level"), F.max("last_day").alias("last_day"),
        F.count(F.lit(1)).alias("recent_days"))
    effect = d.groupBy("origin_airport", "weekday").agg((F.avg("mean_delay") - F.max("overall")).alias("effect"))
    days = level.select("origin_airport", "level", "recent_days",
                        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon)))
                        .alias("forecast_date")).withColumn("weekday", F.dayofweek("forecast_date"))
    out = days.join(effect, ["origin_airport", "weekday"], "left")
    return out.select(F.col("origin_airport").alias("airport_code"), "forecast_date",
                      (F.col("level") + F.coalesce(F.col("effect"), F.lit(0.0))).alias("forecast_mean_departure_delay"),
                      F.col("recent_days").cast("int").alias("history_days"))


def airport_delay_forecast(spark: SparkSession, source_dir: str, horizon: int = 7) -> DataFrame:
    """Next week's daily mean departure delay per origin airport."""
    return forecast_next_week(daily_departure_delay(sources(spark, source_dir).flights()), horizon)
