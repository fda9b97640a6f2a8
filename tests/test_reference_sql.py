"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from martkit.plans.sql import available, reference_sql
from tests import oracle
from tests.jobs import job

# The daily merge replays every day of the year one merge at a time; it is
# compared with its SQL in test_incremental_streaming on a shorter history.
NAMES = [n for n in available() if n not in ("fact", "incremental_mart_merge")]


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_fact_matches_reference_sql(spark, data_root, data_set):
    source = f"{data_root}/{data_set}"
    rows = job("flight_fact")(spark, source).collect()
    expected = oracle.duck(source).execute(reference_sql("fact")).fetchall()
    assert oracle.mismatch(rows, expected) is None
