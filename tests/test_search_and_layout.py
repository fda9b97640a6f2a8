"""Near names, columns that fix others and skippable files, against brute force."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martkit.operators.layout import file_ranges, write_skippable
from martkit.operators.similarity import nearest


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_all_names_compared(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("abé ", k=n)) for n in range(45) for _ in range(4)] + ["z" * 200]

    def misspelt(name: str) -> str:
        letters = list(name)
        for _ in range(rng.randint(0, len(name) // 4 + 1)):
            at = rng.randint(0, len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choices("abé ", k=rng.randint(0, 1))
        return "".join(letters)

    listed = [(f"{i % 90:03}", name) for i, name in enumerate(names)] + [(None, "abab"), ("000", None)]
    texts = {misspelt(name) for name in names for _ in range(3)}
    got = nearest(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"),
                  spark.createDataFrame(listed, "code string, name string")).collect()
    expected = {}
    for text in texts:
        near = [(d, code) for code, name in listed if code and name is not None
                and (d := edits(text, name)) * 5 <= max(len(text), len(name))]
        if near:
            expected[text] = min(near)
    assert len(expected) > 200
    assert {r["text"]: (r["distance"], r["code"]) for r in got} == expected


COLUMNS = ["a", "b", "c", "d", "e"]


def schedule(seed: int, count: int = 600) -> list[tuple]:
    """Rows where a fixes b, and a with c fixes d, with few exceptions and NULLs."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        a, c = rng.randint(0, 9), rng.randint(0, 7)
        row = [a, str(a // 2), c, (a * 31 + c * 17) % 11, rng.randint(0, 3)]
        if rng.random() < 0.01:
            row[rng.choice([1, 3])] = None
        if i % 200 == 7:
            row[3] = 99
        rows.append(tuple(row))
    return rows


def rules_by_brute_force(rows: list[tuple]) -> dict:
    def measured(fixing: tuple, fixed: int) -> tuple:
        groups = defaultdict(Counter)
        for row in rows:
            if all(row[i] is not None for i in (*fixing, fixed)):
                groups[tuple(row[i] for i in fixing)][row[fixed]] += 1
        large = [g for g in groups.values() if g.total() > 1]
        return sum(g.total() for g in large), sum(g.total() - max(g.values()) for g in large)

    found = {}
    n = range(len(COLUMNS))
    for fixing in [(i,) for i in n] + [(i, j) for i in n for j in n if i < j]:
        for fixed in set(n) - set(fixing):
            support, exceptions = measured(fixing, fixed)
            if support >= len(rows) / 2 and exceptions <= support / 100 and not any(((i,), fixed) in found for i in fixing):
                found[fixing, fixed] = (support, exceptions)
    return {(COLUMNS[f[0]], COLUMNS[f[1]] if len(f) > 1 else None, COLUMNS[c]): v for (f, c), v in found.items()}


@pytest.mark.parametrize("files", [1, 12, 64])
def test_files_are_even_and_narrow(spark, out_dir, files):
    rng = random.Random(files)
    # Half of the rows share one carrier, a tenth have none.
    rows = [(f"2024-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", rng.choice(["AA"] * 5 + ["BB", "CC", "DD", "EE", None]),
             f"P{rng.randint(0, 60):02}", i // 2) for i in range(6000)]
    table = spark.createDataFrame(rows, "date string, airline string, airport string, n int").withColumn("date", F.col("date").cast("date"))
    columns = ["date", "airline", "airport"]
    path = write_skippable(table, f"{out_dir}/fact", columns, files)
    stored = spark.read.parquet(path)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, table.collect()))
    ranges = file_ranges(stored, columns).collect()
    assert len(ranges) == files and max(r["row_count"] for r in ranges) <= 1.5 * len(rows) / files
    if files < 64:  # a few cuts can't narrow three columns
        return
    for column in columns:
        values = [r[column] for r in table.select(column).where(F.col(column).isNotNull()).collect()]
        read = sum(r[f"min_{column}"] <= v <= r[f"max_{column}"] for r in ranges if r[f"min_{column}"] is not None for v in values)
        assert read / len(values) / files < 0.6


def test_an_empty_table_can_be_stored(spark, out_dir):
    empty = spark.createDataFrame([], "a string, b int")
    assert spark.read.schema(empty.schema).parquet(write_skippable(empty, f"{out_dir}/t", ["a"], 4)).count() == 0
