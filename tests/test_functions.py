import datetime as dt

from pyspark.sql import functions as F

from martkit.functions import (
    calendar_date,
    clock_hour,
    clock_minutes,
    date_from_parts,
    great_circle_miles,
    parse_decimal_text,
    parse_integer_text,
)


def test_date_from_parts_skips_missing_parts(spark):
    rows = [(2015, 1, 1), (2015, 2, 30), (None, 3, 7), (2015, None, 20), (None, None, None),
            (2015, 3, None), (2015, None, None), (2015, None, 7), (2024, 2, 29), (2023, 2, 29)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()]
    assert got == [dt.date(2015, 1, 1), None, None, None, None,
                   dt.date(2015, 3, 1), dt.date(2015, 1, 1), dt.date(2015, 7, 1), dt.date(2024, 2, 29), None]


def test_calendar_date_needs_every_part(spark):
    rows = [(2024, 2, 29), (2023, 2, 29), (2024, 4, 31), (2024, None, 7), (2024, 13, 1), (2024, 0, 5)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(calendar_date("y", "m", "d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_clock_arithmetic(spark):
    df = spark.createDataFrame([(0,), (59,), (100,), (1345,), (2400,), (None,)], "t int")
    got = df.select(clock_minutes("t"), clock_hour("t")).collect()
    assert [tuple(r) for r in got] == [(0, 0), (59, 0), (60, 1), (825, 13), (1440, 0), (None, None)]


def test_integer_text(spark):
    # Landed text with blanks, signs, trailing ".0" and typing errors.
    values = [" 12 ", "12.0", "-7", "+3", "12.5", "2O24", "", None, "99999999999", "1e3", "12."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_integer_text("v")).collect()]
    assert got == [12, 12, -7, 3, None, None, None, None, None, None, 12]


def test_decimal_text(spark):
    values = ["45.123456", " -181.25 ", "n/a", "45,12345", "1234.56789", "12.000005", None, ".5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    lat = [r[0] for r in df.select(parse_decimal_text("v", 8, 5)).collect()]
    lon = [r[0] for r in df.select(parse_decimal_text("v", 10, 5)).collect()]
    assert [None if x is None else str(x) for x in lat] == [
        "45.12346", "-181.25000", None, None, None, "12.00001", None, "0.50000"]
    assert str(lon[1]) == "-181.25000" and str(lon[4]) == "1234.56789"


def test_great_circle(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 69.09) < 0.01 and got[1] == 0.0
