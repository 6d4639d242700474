"""Batched, level-wise discovery against a one-candidate-at-a-time brute force."""

import pytest

from fdscope import Custom, Delta, Exact, Soft, discover
from pyspark.sql import functions as F

from . import brute

MEASUREMENTS = ["sensor_id", "location", "lat", "lon", "timestamp", "pressure", "temperature",
                "humidity"]
CASES = {
    "exact": (Exact(), brute.exact, {}),
    "exact_ignore": (Exact(nulls="ignore"), brute.exact, {"nulls": "ignore"}),
    "soft": (Soft(0.8), brute.soft, {}),
    "soft_table": (Soft(0.8, scope="table"), brute.soft_table, {}),
    "delta": (Delta(0.1), brute.delta, {}),
    "delta_float": (Delta(0.1, arithmetic="float"), brute.delta, {"arithmetic": "float"}),
    "custom": (Custom("custom", lambda n, isnull: F.count(F.lit(1)) <= 2), brute.at_most_two, {}),
}


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    """The smallest readings table; NULLs, NaN, repeated rows and moved sensors included."""
    path = f"{data_dir}/sf0.001/readings.parquet"
    codes, raw = brute.load(path, MEASUREMENTS)
    return spark.read.parquet(path), codes, raw


@pytest.mark.parametrize("case", sorted(CASES))
def test_minimal_matches_brute_force(readings, case):
    df, codes, raw = readings
    criterion, test, kw = CASES[case]
    expected = brute.minimal(brute.all_holding(codes, raw, MEASUREMENTS, test, **kw))
    got = {(r.lhs, r.rhs) for r in discover(df, criterion, MEASUREMENTS).collect()}
    assert got == expected


def test_all_holding_matches_brute_force(readings):
    df, codes, raw = readings
    expected = brute.all_holding(codes, raw, MEASUREMENTS, brute.exact, nulls="ignore")
    got = {(r.lhs, r.rhs) for r in
           discover(df, Exact(nulls="ignore"), MEASUREMENTS, minimal=False).collect()}
    assert got == expected
