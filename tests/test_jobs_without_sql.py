"""Registered jobs whose result SQL cannot state exactly, checked against their
error bounds or a brute-force answer on the small data sets."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest

from martkit.plans import distributions, loads, network
from martkit.plans.tables import FLIGHT_COLUMNS
from martkit.streaming.jobs import streaming_daily_counts_watermark
from tests import oracle

KEY = ["year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
       "scheduled_departure"]


@pytest.fixture(scope="module")
def flights_pd(data_root):
    return pd.read_parquet(f"{data_root}/odd/flights.parquet")


def completed(df):
    return df[(df.cancelled == 0) & (df.diverted == 0) & df.arrival_delay.notna()]


def test_approx_percentiles_within_rank_error(spark, data_root, flights_pd):
    got = distributions.approx_delay_percentiles(spark, f"{data_root}/odd").collect()
    done = completed(flights_pd)
    for r in got:
        values = np.sort(done[done.airline.isna() if r["airline"] is None else done.airline == r["airline"]]
                         .arrival_delay.to_numpy())
        n = len(values)
        assert r["completed"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = np.searchsorted(values, r[name], "left") + 1
            hi = np.searchsorted(values, r[name], "right")
            # One rank of slack: for small groups no whole rank lies within 0.01 n of p n.
            assert lo <= hi and lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_approx_distinct_tails_within_bound(spark, data_root):
    source = f"{data_root}/odd"
    got = {(r["airline"], r["month"]): r for r in distributions.approx_distinct_tails(spark, source).collect()}
    exact = oracle.duck(source).execute(
        "SELECT airline, month, count(*), count(DISTINCT tail_number) FROM flights "
        "WHERE TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for airline, month, rows, tails in exact:
        r = got[(airline, month)]
        assert r["flight_rows"] == rows and abs(r["approx_tails"] - tails) <= 0.05 * tails + 1


def test_stratified_sample_bounds_and_reproducibility(spark, data_root, flights_pd):
    source = f"{data_root}/odd"
    a = distributions.stratified_flight_sample(spark, source, 0.01, 7)
    b = distributions.stratified_flight_sample(spark, source, 0.01, 7)
    assert oracle.mismatch(a.collect(), b.collect()) is None
    sizes = flights_pd.groupby(flights_pd.airline.fillna("<null>")).size()
    drawn = {(r["airline"] or "<null>"): r["count"] for r in a.groupBy("airline").count().collect()}
    for stratum, n in sizes.items():
        assert abs(drawn.get(stratum, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    whole = oracle.normalise(spark.read.parquet(f"{source}/flights.parquet").select(*FLIGHT_COLUMNS).collect())
    picked = oracle.normalise(a.collect())
    assert all(whole[row] >= k for row, k in picked.items())


def test_sample_does_not_depend_on_the_folder(spark, data_root, out_dir):
    shutil.copytree(f"{data_root}/odd", f"{out_dir}/elsewhere")
    here = distributions.stratified_flight_sample(spark, f"{data_root}/odd", 0.01, 7).collect()
    there = distributions.stratified_flight_sample(spark, f"{out_dir}/elsewhere", 0.01, 7).collect()
    assert here and oracle.mismatch(here, there) is None


def test_schema_drift_on_landed_header(spark, data_root):
    rows = loads.schema_drift_check(spark, f"{data_root}/odd").collect()
    assert len(rows) == 31 and all(r["expected"] and r["present"] for r in rows)


def test_pagerank_job_matches_dense_solution(spark, data_root):
    source = f"{data_root}/sf0.001"
    got = {r["airport_code"]: r["score"] for r in network.airport_network_rank(spark, source).collect()}
    edges = oracle.duck(source).execute(
        "SELECT origin_airport, destination_airport, count(*) FROM flights GROUP BY ALL").fetchall()
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {c: i for i, c in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, d, c in edges:
        w[idx[d], idx[s]] += c
    out = w.sum(axis=0)
    p = np.where(out > 0, w / np.where(out > 0, out, 1), 0)
    n = len(nodes)
    x = np.linalg.solve(np.eye(n) - 0.85 * p - 0.85 * np.outer(np.ones(n), (out == 0).astype(float)) / n,
                        np.full(n, 0.15 / n))
    x /= x.sum()
    assert set(got) == set(nodes)
    assert max(abs(got[c] - x[idx[c]]) / x[idx[c]] for c in nodes) < 1e-4


def test_watermarked_counts_equal_batch_counts_for_closed_days(spark, data_root):
    source = f"{data_root}/sf0.001"
    got = {(r[0], r[1]): r[2] for r in streaming_daily_counts_watermark(spark, source).collect()}
    batch = oracle.duck(source).execute(
        "SELECT origin_airport, fd, count(*) FROM (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) "
        "AS DATE) AS fd FROM flights) WHERE fd IS NOT NULL GROUP BY ALL").fetchall()
    closed = max(d for _, d, _ in batch)
    expected = {(o, d): c for o, d, c in batch if (closed - d).days > 3}
    assert {k: v for k, v in got.items() if (closed - k[1]).days > 3} == expected
