"""Real CSV files with headers land without losing or shifting a value."""

from martkit.plans.loads import land_csv, land_drops
from martkit.sinks.files import LOSSLESS_CSV
from martkit.sources import read_snapshot

# Made-up rows: quotes, commas, line breaks, blanks, a copy of the header, a repeat and a row without values.
ROWS = [("AA", 'Alpha, "Air"'), (" b", "Beta\nAir "), ("IATA_CODE", "AIRLINE"), ("AA", 'Alpha, "Air"'), (None, None)]


def test_files_of_one_drop_land_as_one_snapshot(spark, out_dir):
    drop = spark.createDataFrame(ROWS, "IATA_CODE string, AIRLINE string")
    drop.repartition(3).write.options(header=True, **LOSSLESS_CSV).csv(f"{out_dir}/drop")
    figures = land_drops(spark, {"landed_airlines": f"{out_dir}/drop"}, f"{out_dir}/landed", "2024-01-05", **LOSSLESS_CSV)
    assert [tuple(r) for r in figures.orderBy("position").collect()] == [
        ("landed_airlines", "IATA_CODE", 1, 5, 4, 3), ("landed_airlines", "AIRLINE", 2, 5, 4, 3)]
    back = read_snapshot(spark, f"{out_dir}/landed", "Airlines", "2024-01-05", schema=drop.schema, fmt="parquet")
    assert sorted(map(str, back.collect())) == sorted(map(str, drop.collect()))


def test_a_plain_csv_file_lands_as_text(spark, out_dir):
    with open(f"{out_dir}/airlines.csv", "w", encoding="utf-8") as file:
        file.write("IATA_CODE,AIRLINE\n01,Zero One\nBB,\n")
    land_csv(spark, f"{out_dir}/airlines.csv", out_dir, "Airlines", "2024-01-05")
    back = read_snapshot(spark, out_dir, "Airlines", "2024-01-05", fmt="parquet")
    assert sorted(map(tuple, back.collect()), key=str) == [("01", "Zero One"), ("BB", None)]
