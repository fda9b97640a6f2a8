from pyspark.sql import functions as F

from martkit.plans.loads import flight_field_checks, type_flights
from martkit.plans.tables import FLIGHT_COLUMNS


def landed_row(**over):
    row = {c.upper(): "1" for c in FLIGHT_COLUMNS}
    for c in ("AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLATION_REASON"):
        row[c] = "X"
    row.update(over)
    return row


def test_typed_flight_load_quarantines_unreadable_rows(spark, out_dir):
    # Made-up landed rows: a clean row, padded and ".0" numbers, 'NA', a typo and a header line.
    rows = [landed_row(), landed_row(YEAR=" 2024 ", DISTANCE="300.0", WEATHER_DELAY="NA"),
            landed_row(YEAR="2O24"), {c.upper(): c.upper() for c in FLIGHT_COLUMNS}, landed_row(AIRLINE="NA")]
    landed = spark.createDataFrame(rows).select(*[c.upper() for c in FLIGHT_COLUMNS])
    good = type_flights(landed, f"{out_dir}/q")
    bad = spark.read.parquet(f"{out_dir}/q")
    assert good.count() + bad.count() == landed.count() == 5
    typed = {r["distance"]: r for r in good.collect()}
    assert typed[300]["year"] == 2024 and typed[300]["weather_delay"] is None
    assert sorted(r["YEAR"] for r in bad.collect()) == ["2O24", "YEAR"]
    assert bad.where(F.col("YEAR") == "2O24").first()["failing"] == ["year"]
    assert "typed" in flight_field_checks(landed).columns
