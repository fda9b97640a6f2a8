"""Declared-constraint jobs against a brute-force count over the landed text."""

import re

import pandas as pd
import pytest

from martkit.plans import checks


def brute_force(frame: pd.DataFrame, limits: dict, key: str, nullable: set, numeric: dict) -> dict:
    out = {}
    for col, limit in limits.items():
        values = frame[col]
        present = values.dropna()
        if col not in nullable:
            out[(col, "not_null")] = int(values.isna().sum())
        if limit is not None:
            out[(col, "max_length")] = int((present.str.len() > limit).sum())
    keys = frame[key].dropna()
    counts = keys.value_counts()
    out[(key, "primary_key")] = int(counts[counts > 1].sum())
    plain = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")
    for col, integer_digits in numeric.items():
        def bad(v):
            if not plain.match(v):
                return True
            return abs(float(v.strip())) >= 10 ** integer_digits
        out[(col, "numeric")] = int(frame[col].dropna().map(bad).sum())
    return out


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_airport_constraints(spark, data_root, data_set):
    source = f"{data_root}/{data_set}"
    frame = pd.read_parquet(f"{source}/landed_airports.parquet")
    expected = brute_force(frame, {"IATA_CODE": 3, "AIRPORT": 100, "CITY": 30, "STATE": 2, "COUNTRY": 3,
                                   "LATITUDE": None, "LONGITUDE": None}, "IATA_CODE",
                           {"LATITUDE", "LONGITUDE"}, {"LATITUDE": 3, "LONGITUDE": 5})
    got = {(r["column_name"], r["constraint_name"]): r["unexpected_count"]
           for r in checks.airport_constraint_check(spark, source).collect()}
    assert got == expected


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_airline_constraints(spark, data_root, data_set):
    source = f"{data_root}/{data_set}"
    frame = pd.read_parquet(f"{source}/landed_airlines.parquet")
    expected = brute_force(frame, {"IATA_CODE": 2, "AIRLINE": 50}, "IATA_CODE", set(), {})
    rows = checks.airline_constraint_check(spark, source).collect()
    assert {(r["column_name"], r["constraint_name"]): r["unexpected_count"] for r in rows} == expected
    assert all(r["success"] == (r["unexpected_count"] == 0) and r["row_count"] == len(frame) for r in rows)
