"""Data-quality checks that run as Spark jobs.

A check produces one report row::

    position int, table_name string, check_name string, column_name string,
    success boolean, row_count bigint, unexpected_count bigint, sample array<string>

Only report rows and a few sample values reach the driver. The checks on one table
share two scans of it: one counts rows and NULLs, the other counts the rows of each
value in the checked columns, combined in each task before the shuffle. Membership
in a parent table is a join of these counts with the parent's distinct keys. The
sample holds the smallest distinct offending values, so it does not depend on
partitioning.

Semantics: unique, in-set and found-in ignore NULLs, as SQL constraints do;
every row of a repeated value counts as unexpected; counting checks pass on an
empty table; a check on a missing column fails.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.star import maybe_broadcast
from martkit.runtime import ensure_checkpoint_dir

SAMPLE_SIZE = 20

REPORT_COLUMNS = ["position", "table_name", "check_name", "column_name", "success",
                  "row_count", "unexpected_count", "sample"]


class CheckFailed(AssertionError):
    """Raised once, after every check ran, when any check failed."""

    def __init__(self, failed: list[dict]):
        self.failed = failed
        names = ", ".join(f"#{r['position']} {r['table_name']}.{r['column_name']} {r['check_name']}"
                          for r in failed)
        super().__init__(f"{len(failed)} check(s) failed: {names}")


@dataclass(frozen=True)
class Check:
    """One expectation on one table.

    ``kind`` is one of: not_null, unique, in_set, found_in, violates,
    column_exists, row_count.
    """

    kind: str
    table: str
    column: str | None = None
    name: str | None = None
    values: tuple = ()
    parent: tuple[str, str] | None = None
    expected: int | None = None
    offending: Callable[[Column], Column] | None = field(default=None, compare=False)

    @property
    def check_name(self) -> str:
        return self.name or self.kind


def not_null(table: str, column: str, name: str | None = None) -> Check:
    return Check("not_null", table, column, name)


def unique(table: str, column: str, name: str | None = None) -> Check:
    return Check("unique", table, column, name)


def in_set(table: str, column: str, values: Sequence, name: str | None = None) -> Check:
    return Check("in_set", table, column, name, values=tuple(v for v in values if v is not None))


def found_in(table: str, column: str, parent_table: str, parent_column: str,
             name: str | None = None) -> Check:
    return Check("found_in", table, column, name, parent=(parent_table, parent_column))


def violates(table: str, column: str, offending: Callable[[Column], Column], name: str) -> Check:
    """Non-NULL values for which ``offending(column)`` is true are unexpected."""
    return Check("violates", table, column, name, offending=offending)


def max_length(table: str, column: str, limit: int, name: str = "max_length") -> Check:
    return violates(table, column, lambda c: F.char_length(c) > limit, name)


def column_exists(table: str, column: str, name: str | None = None) -> Check:
    return Check("column_exists", table, column, name)


def row_count_equals(table: str, expected: int, name: str | None = None) -> Check:
    return Check("row_count", table, None, name, expected=expected)


REPORT_SCHEMA = ("position int, table_name string, check_name string, column_name string, success boolean, "
                 "row_count bigint, unexpected_count bigint, sample array<string>")


def _values_found(df: DataFrame, items: Sequence[tuple[int, Check]], tables: Mapping[str, DataFrame],
                  sample_size: int) -> dict[int, tuple[int, list[str]]]:
    """By position: how many rows hold an offending value, and the smallest such values.

    One scan counts the rows of each value in every checked column. All checks are
    decided on these counts; membership by one join with the parents' tagged keys.
    """
    def entry(pos: int, check: Check) -> Column:
        c = F.col(check.column)
        bad = F.lit(False)
        if check.kind == "in_set":
            bad = ~c.isin(list(check.values))
        elif check.kind == "violates":
            bad = F.coalesce(check.offending(c), F.lit(False))
        return F.struct(F.lit(pos).alias("p"), c.cast("string").alias("v"), bad.alias("bad"))

    pairs = df.select(F.explode(F.array(*[entry(p, c) for p, c in items])).alias("e")).select("e.*").where("v is not null")
    counted = pairs.groupBy("p", "v").agg(F.count(F.lit(1)).alias("n"), F.max("bad").alias("bad"))
    repeated = [p for p, c in items if c.kind == "unique"]
    offends = F.col("bad") | (F.col("p").isin(repeated) & (F.col("n") > 1))
    members = [(p, c) for p, c in items if c.kind == "found_in"]
    if members:
        keys = reduce(DataFrame.unionByName, [
            tables[c.parent[0]].select(F.lit(p).alias("kp"), F.col(c.parent[1]).cast("string").alias("k")) for p, c in members])
        keys = keys.where(F.col("k").isNotNull()).distinct()
        counted = counted.join(maybe_broadcast(keys), (F.col("p") == F.col("kp")) & (F.col("v") == F.col("k")), "left")
        offends = offends | (F.col("p").isin([p for p, _ in members]) & F.col("k").isNull())
    ensure_checkpoint_dir(df.sparkSession)
    offending = counted.where(offends).select("p", "v", "n").checkpoint()
    totals = {r["p"]: r["n"] for r in offending.groupBy("p").agg(F.sum("n").alias("n")).collect()}
    place = F.row_number().over(Window.partitionBy("p").orderBy("v"))
    samples: dict[int, list[str]] = {}
    for r in offending.select("p", "v", place.alias("place")).where(F.col("place") <= sample_size).orderBy("p", "place").collect():
        samples.setdefault(r["p"], []).append(r["v"])
    return {p: (totals.get(p, 0), samples.get(p, [])) for p, _ in items}


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check], first_position: int = 1,
               sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Evaluate every check and return the report, one row per check, in order.

    The checks run at once. Each table is scanned at most twice, whatever the number
    of checks on it: for row and NULL counts, and for the values of checked columns.
    """
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for position, check in enumerate(checks, start=first_position):
        by_table.setdefault(check.table, []).append((position, check))
    report = []
    for name, items in by_table.items():
        df = tables[name]
        usable = [(p, c) for p, c in items if c.kind != "column_exists" and (c.column is None or c.column in df.columns)]
        nulls = [F.count_if(F.col(c.column).isNull()).alias(f"nulls{p}") for p, c in usable if c.kind == "not_null"]
        stats = df.agg(F.count(F.lit(1)).alias("rows"), *nulls).first() if usable else None
        valued = [(p, c) for p, c in usable if c.kind in ("unique", "in_set", "found_in", "violates")]
        found = _values_found(df, valued, tables, sample_size) if valued else {}
        for position, check in items:
            rows, unexpected, sample = None, None, []
            if (position, check) not in usable:
                success = check.kind == "column_exists" and check.column in df.columns
            elif check.kind == "row_count":
                rows = stats["rows"]
                success = rows == check.expected
            else:
                rows = stats["rows"]
                unexpected, sample = found.get(position) or (stats[f"nulls{position}"], [])
                success = unexpected == 0
            report.append((position, check.table, check.check_name, check.column, success, rows, unexpected, sample))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(sorted(report), REPORT_SCHEMA)


def failures(report: DataFrame) -> list[dict]:
    """Collect the failed report rows (report rows are few by construction)."""
    return [r.asDict() for r in report.where(~F.col("success")).collect()]


def require(report: DataFrame) -> DataFrame:
    """Raise :class:`CheckFailed` once if any check failed; else return the report."""
    failed = failures(report)
    if failed:
        raise CheckFailed(failed)
    return report
