"""Write a table so that filters on any of several columns skip most of its files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.runtime import ensure_checkpoint_dir

# Rows that agree in all ordering columns can be parted into so many shares.
SHARES = 64


def _keys(columns: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"__key{i}") for i, c in enumerate(columns)]


def _step(placed: DataFrame, cuts: list[tuple], level: int, keys: int) -> DataFrame:
    """Move the rows beyond the cut of their range to the first file of its second half."""
    table = F.broadcast(placed.sparkSession.createDataFrame(cuts, "__file int, __cut string, __part double, __half int"))
    key = F.col(f"__key{level % keys}")
    draw = F.pmod(F.xxhash64("__share", *[f"__key{i}" for i in range(keys)], F.lit(level)), F.lit(1 << 20)) / (1 << 20)
    beyond = (key > F.col("__cut")) | ((key == F.col("__cut")) & (draw >= F.col("__part")))
    return placed.join(table, "__file", "left").withColumn(
        "__file", F.col("__file") + F.when(beyond, F.col("__half")).otherwise(0)).drop("__cut", "__part", "__half")


def write_skippable(df: DataFrame, path: str, columns: Sequence[str], files: int = 64) -> str:
    """Write ``df`` to ``path`` as ``files`` Parquet files of about equal row counts, each
    with a narrow range of every column in ``columns`` (text or dates; NULL comes first).

    The rows are halved by the first column, the halves by the second, and so on in turn.
    A value with very many rows is parted between both halves, so no file grows with it.
    The cuts come from counts by distinct values, and only one cut a file reaches the
    driver. ``df`` is read twice and must give the same rows each time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    share = F.pmod(F.xxhash64(*df.columns), F.lit(SHARES)).cast("int").alias("__share")
    first = F.lit(0).alias("__file")
    names = [f"__key{i}" for i in range(len(columns))]
    cells = df.select(*_keys(columns), share, first).groupBy(*names, "__share", "__file").agg(F.count("*").alias("__rows")).checkpoint()
    rows = df.select("*", *_keys(columns), share, first)
    sizes, level = {0: files}, 0
    while any(n > 1 for n in sizes.values()):
        key = names[level % len(names)]
        halves = cells.sparkSession.createDataFrame(
            [(f, (n // 2) / n) for f, n in sizes.items() if n > 1], "__file int, __left double")
        whole = Window.partitionBy("__file")
        counted = cells.groupBy("__file", key).agg(F.sum("__rows").alias("n")).join(F.broadcast(halves), "__file")
        summed = counted.withColumn("upto", F.sum("n").over(whole.orderBy(key))).withColumn("goal", F.sum("n").over(whole) * F.col("__left"))
        found = summed.where("upto - n < goal and upto >= goal").select(
            "__file", F.col(key).alias("cut"), ((F.col("goal") - F.col("upto") + F.col("n")) / F.col("n")).alias("part")).collect()
        cuts = [(r["__file"], r["cut"], r["part"], sizes[r["__file"]] // 2) for r in found]
        cells, rows = (_step(t, cuts, level, len(names)) for t in (cells, rows))
        sizes = {start: n for f, size in sizes.items() for start, n in ((f, size // 2), (f + size // 2, size - size // 2)) if n}
        level += 1
    rows.repartitionById(files, F.col("__file")).sortWithinPartitions(*columns).select(*df.columns).write.parquet(path)
    return path


def file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(file_name, row_count, min_X, max_X, ...) of every file that ``df`` was read from."""
    named = df.select(F.col("_metadata.file_name").alias("file_name"), *columns)
    return named.groupBy("file_name").agg(
        F.count("*").alias("row_count"), *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))])
