"""Evidence and single-candidate checks over the readings.

These jobs explain verdicts: which groups break a dependency, what values a
group holds, how values spread.  Checks over all 56 one-column candidates run
as one pass per plan, not one query per candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import groups
from ..plans.criteria import Delta, Exact, Soft
from ..plans.discovery import all_candidates, validate
from .discovery import MEASUREMENTS, readings


def _single_column_candidates(rhs_filter=None):
    return all_candidates(MEASUREMENTS, 1, 1, rhs_filter)


def fd_violating_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors reported from more than one (non-NULL) location."""
    return groups.violating_groups(readings(spark, base_dir), "sensor_id", "location")


def rhs_value_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct latitudes of each location, NULL included, sorted."""
    return groups.rhs_value_sets(readings(spark, base_dir), "location", "lat", alias="lat_values")


def pair_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (location, longitude) pair."""
    return groups.pair_frequencies(readings(spark, base_dir), ["location", "lon"])


def conditional_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each longitude's share of the rows of its location."""
    return groups.conditional_distribution(readings(spark, base_dir), "location", "lon")


def delta_group_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest latitude of each location, their spread and row count."""
    return groups.group_ranges(readings(spark, base_dir), "location", "lat")


def candidate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading projected onto all 56 one-column candidates as text pairs."""
    return groups.candidate_pairs(readings(spark, base_dir), _single_column_candidates())


def fd_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups breaking exactness (NULL counting as a value) per one-column candidate."""
    v = validate(readings(spark, base_dir), _single_column_candidates(), Exact())
    return v.select("lhs", "rhs", F.col("failing").alias("violating_groups"), "holds")


def fd_max_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most distinct right-hand values (NULL counting) in any group, per candidate."""
    v = validate(readings(spark, base_dir), _single_column_candidates(), Exact(),
                 plan="frequency")
    return v.select("lhs", "rhs", F.coalesce("max_values", F.lit(0)).alias("max_fanout"))


def approx_max_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest group fan-out per candidate, as a float estimate.

    Per-group sketches would hold one HyperLogLog buffer per group and column --
    far more state than the distinct pairs themselves -- so the estimate is the
    exact fan-out from the map-side-combined frequency plan.
    """
    return fd_max_fanout(spark, base_dir).select(
        "lhs", "rhs", F.col("max_fanout").cast("double").alias("max_fanout_estimate"))


def soft_fd_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups whose commonest value reaches 80%, per one-column candidate."""
    v = validate(readings(spark, base_dir), _single_column_candidates(), Soft(0.8))
    return v.select("lhs", "rhs", "groups", (F.col("groups") - F.col("failing"))
                    .alias("passing_groups"), "holds")


def _numeric_rhs(df):
    types = dict(df.dtypes)
    return lambda c: types[c] not in ("timestamp", "timestamp_ntz", "date")


def delta_fd_check_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups whose spread exceeds 0.1 in exact decimal, per numeric one-column candidate."""
    df = readings(spark, base_dir)
    v = validate(df, _single_column_candidates(_numeric_rhs(df)), Delta(0.1))
    return v.select("lhs", "rhs", F.col("failing").alias("failing_groups"), "holds")


def delta_fd_check_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups whose double spread is not below 0.1, per numeric one-column candidate."""
    df = readings(spark, base_dir)
    v = validate(df, _single_column_candidates(_numeric_rhs(df)), Delta(0.1, arithmetic="float"))
    return v.select("lhs", "rhs", F.col("failing").alias("failing_groups"), "holds")


def delta_fd_check_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Widest time spread of the readings' timestamps within the groups of each column."""
    cands = [((c,), "timestamp") for c in MEASUREMENTS if c != "timestamp"]
    v = validate(readings(spark, base_dir), cands, Delta(0.1), with_metric=True)
    return v.select("lhs", "rhs", F.col("metric").cast("bigint").alias("max_spread_us"), "holds")


# Reference SQL (DuckDB) stating what some of these jobs return; the tests compare them.

SENSORS_WITH_SEVERAL_LOCATIONS_SQL = """
SELECT sensor_id, COUNT(DISTINCT location) AS n_values
FROM readings GROUP BY sensor_id HAVING COUNT(DISTINCT location) > 1
"""

LOCATION_LONGITUDE_COUNTS_SQL = """
SELECT location, lon, COUNT(*) AS n FROM readings GROUP BY location, lon
"""

LONGITUDE_SHARES_SQL = """
SELECT location, lon, COUNT(*) AS n,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY location) AS share
FROM readings GROUP BY location, lon
"""

LATITUDE_RANGES_SQL = """
SELECT location, MIN(lat) AS lo, MAX(lat) AS hi, MAX(lat) - MIN(lat) AS spread, COUNT(*) AS rows
FROM readings GROUP BY location
"""
