"""Every query with a SQL statement of its result agrees with DuckDB over the same tables."""

import pytest

from starfold.plans import  streams
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("days", [30, 90])
def test_long_windows_match_sql(spark, sf001, con_sf001, days):
    df = streams.stream_window_counts(spark, sf001, days=days)
    assert assert_same(df, con_sf001, streams.window_counts_sql(days)) > 0
