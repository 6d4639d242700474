"""Dependency searches over the sensor tables.

Each job takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Searches read only the
columns they test (the projection reaches the Parquet scan), persist that
projection for the levels of one search, and move only verdicts to the driver.
"""

from __future__ import annotations

import logging
from decimal import Decimal
from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cleaning, profile
from ..plans import evidence
from ..plans.criteria import Custom, Delta, Exact, Soft, is_numeric
from ..plans.discovery import (DEPENDENCY_SCHEMA, all_candidates, discover, evaluate_candidates,
                               lhs_text, validate)
from ..plans.keys import minimal_keys as find_minimal_keys
from ..plans.ordering import columns_rising_together
from ..plans.sampling import estimate_confidence
from ..sources.tables import read_parquet_table

log = logging.getLogger(__name__)

#: the eight measurement columns of a reading that searches run over
MEASUREMENTS = ["sensor_id", "location", "lat", "lon", "timestamp", "pressure", "temperature",
                "humidity"]
#: columns of the customer / nation / region view with natural dependencies
GEO_COLUMNS = ["c_custkey", "c_mktsegment", "c_nationkey", "n_name", "n_regionkey", "r_name"]
#: per-column tolerances for a delta search: units of the column, minutes for time
CUSTOM_TOLERANCES = {"lat": 0.001, "lon": 0.001, "pressure": 50, "temperature": 0.5,
                     "humidity": 2, "sensor_id": 0, "location": 0, "timestamp": 1}
#: shares tried by the soft-dependency profile
TAU_PROFILE = [0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 1.0]


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet_table(spark, base_dir, "readings")


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# ------------------------------------------------------------------- minimal searches

def minimal_exact_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies among the eight measurement columns (NULL is a value)."""
    return discover(readings(spark, base_dir), Exact(), MEASUREMENTS)


def nulls_ignored_minimal_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies when NULL right-hand values are ignored."""
    return discover(readings(spark, base_dir), Exact(nulls="ignore"), MEASUREMENTS)


def fds_all_holding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exact dependency with 1 to 3 determining columns, NULL right-hand values ignored."""
    return discover(readings(spark, base_dir), Exact(nulls="ignore"), MEASUREMENTS, minimal=False)


def minimal_soft_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal soft dependencies: the commonest value covers >= 80% of every group."""
    return discover(readings(spark, base_dir), Soft(0.8), MEASUREMENTS)


def soft_fds_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal soft dependencies by whole-table share (commonest-value rows >= 80% of rows)."""
    return discover(readings(spark, base_dir), Soft(0.8, scope="table"), MEASUREMENTS)


def minimal_delta_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal delta dependencies: spread <= 0.1 in exact decimal, time under 6 seconds."""
    return discover(readings(spark, base_dir), Delta(0.1), MEASUREMENTS)


def minimal_delta_fds_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal delta dependencies, floating-point variant: spread strictly below 0.1."""
    return discover(readings(spark, base_dir), Delta(0.1, arithmetic="float"), MEASUREMENTS)


def delta_fds_custom_tolerances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal delta dependencies with a tolerance per determined column."""
    return discover(readings(spark, base_dir), Delta(0.1, per_column=CUSTOM_TOLERANCES),
                    MEASUREMENTS)


def discover_custom_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal search with a caller's group test: at most two distinct values (NULL counting)."""
    at_most_two = Custom("custom", lambda n, is_null: F.count(F.lit(1)) <= 2)
    return discover(readings(spark, base_dir), at_most_two, MEASUREMENTS)


def within_one_percent(value: Column) -> Column:
    """Whether a group's values lie within one percent of the larger end, in exact decimal.

    NULLs are left out; a group with NaN passes only if it has no number.
    """
    low, high = F.min(value), F.max(value)  # NaN is larger than any number
    a, b = low.try_cast("decimal(30,9)"), high.try_cast("decimal(30,9)")
    close = b - a <= F.greatest(F.abs(a), F.abs(b)) * F.lit(Decimal("0.01"))
    return F.when(high.isNull(), True).when(F.isnan(high), F.isnan(low)).otherwise(close)


def discover_relative_tolerance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal search with a caller's test of the values: each group within one percent."""
    return discover(readings(spark, base_dir), Custom("custom", values=within_one_percent), MEASUREMENTS,
                    rhs_columns=["lat", "lon", "pressure", "temperature", "humidity"])


def soft_fds_given_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal soft dependencies of both sensor tables that aren't exact, for triage.

    ``weakest_share`` is the smallest share that a group's commonest value has.
    """
    parts = []
    for target, df, columns in (("readings", readings(spark, base_dir), MEASUREMENTS),
                                ("station_hours", station_hours(spark, base_dir), None)):
        soft = [(r.lhs.split(","), r.rhs) for r in discover(df, Soft(0.8), columns).collect()]
        parts.append(validate(df, soft, Soft(0.8)).where("max_values > 1").select(
            F.lit(target).alias("target"), "lhs", "rhs", "lhs_size", F.col("min_share").alias("weakest_share")))
    return parts[0].union(parts[1])


def discovery_search_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column sets a search of the hourly table would test, with estimated group counts."""
    return profile.search_plan(station_hours(spark, base_dir))


def approx_fd_confidence_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated share of readings that agree with their group's commonest value, per candidate."""
    return estimate_confidence(readings(spark, base_dir), MEASUREMENTS)


def all_kinds_minimal_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact, soft and delta minimal dependencies in one table, sharing one persisted scan."""
    data = _persisted(evidence.spread(readings(spark, base_dir).select(MEASUREMENTS)))
    try:
        parts = [discover(data, c, MEASUREMENTS, persist=False)
                 for c in (Exact(), Soft(0.8), Delta(0.1))]
    finally:
        data.unpersist()
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def geo_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers joined to nation and region: a table with natural dependencies.

    The nation and region sides are dimension tables of fixed size (25 and 5
    rows by definition of the schema), so they are broadcast.
    """
    c = read_parquet_table(spark, base_dir, "customer")
    n = read_parquet_table(spark, base_dir, "nation")
    r = read_parquet_table(spark, base_dir, "region")
    return (c.join(F.broadcast(n), c.c_nationkey == n.n_nationkey)
            .join(F.broadcast(r), F.col("n_regionkey") == r.r_regionkey)
            .select(*GEO_COLUMNS))


def geo_minimal_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies of customers with their nation and region."""
    return discover(geo_view(spark, base_dir), Exact(), GEO_COLUMNS)


def station_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet_table(spark, base_dir, "station_hours")


def order_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the hourly table that rise together, to choose sort and partition columns."""
    return columns_rising_together(station_hours(spark, base_dir))


def station_hours_minimal_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies among all 22 columns of the hourly station table."""
    return discover(station_hours(spark, base_dir), Exact())


def station_hours_soft_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal soft dependencies (80%) among the hourly station table's columns."""
    return discover(station_hours(spark, base_dir), Soft(0.8))


def station_hours_delta_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal delta dependencies with numeric, time and date right sides."""
    return discover(station_hours(spark, base_dir), Delta(0.1))


def site_join_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings joined to the sensor registry on sensor and site.

    Both sides shuffle on ``(sensor_id, location)``; the registry grows with
    the number of sensors, so no broadcast is forced and AQE decides at run
    time from the measured size.
    """
    r = readings(spark, base_dir).select("sensor_id", "location", "file_month")
    s = read_parquet_table(spark, base_dir, "sensor_sites").select(
        "sensor_id", "location", "sensor_type", "indoor",
        F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"))
    return r.join(s, ["sensor_id", "location"]).select(
        "sensor_id", "location", "sensor_type", "indoor", "site_lat", "site_lon", "file_month")


def site_join_minimal_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies among sensor, site and registry columns."""
    return discover(site_join_view(spark, base_dir), Exact())


def readings_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet_table(spark, base_dir, "readings_text")


def minimal_exact_fds_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies of the text export, comparing cells exactly as written."""
    df = cleaning.drop_index_column(readings_text(spark, base_dir))
    return discover(df, Exact())


def minimal_delta_fds_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal delta dependencies of the text export.

    Each column's kind is decided from all its values first (one pass); time
    and numeric columns are tested on their parsed values (other text counts as
    NULL) while grouping keeps the raw text.
    """
    df = cleaning.drop_index_column(readings_text(spark, base_dir))
    kinds = {r["column"]: r["kind"] for r in cleaning.column_kinds(df).collect()}
    for column, kind in kinds.items():
        log.info("column %s has kind %s", column, kind)
    values = {c: cleaning.kind_values(c, k) for c, k in kinds.items() if k != "other"}
    return discover(df, Delta(0.1), rhs_columns=list(values), rhs_values=values)


def discover_given_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-column determinants of the readings, skipping ones implied by declared rules."""
    from .rules import declared_known_rules
    known = declared_known_rules(spark, base_dir, MEASUREMENTS, max_lhs=2)
    return discover(readings(spark, base_dir), Exact(), MEASUREMENTS, min_lhs=2, max_lhs=2,
                    minimal=False, known=known)


def minimal_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal sets of up to three measurement columns that identify a reading."""
    return find_minimal_keys(readings(spark, base_dir), MEASUREMENTS, 3)


def station_hours_minimal_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal sets of up to three columns that identify an hourly station record."""
    return find_minimal_keys(station_hours(spark, base_dir), None, 3)


# -------------------------------------------------------------- scores and profiles

def _readings_prepared(spark, base_dir, by=()):
    return evidence.prepare(readings(spark, base_dir), MEASUREMENTS, by=list(by))


def _index_candidates(columns, cands):
    index = {c: i for i, c in enumerate(columns)}
    return [(tuple(sorted(index[c] for c in lhs)), index[rhs]) for lhs, rhs in cands]


def _name(columns, cand):
    lhs, rhs = cand
    return lhs_text(columns[i] for i in lhs), columns[rhs]


def fd_confidence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How nearly every candidate holds: share of rows agreeing with their group's
    commonest value, and the weakest group's share."""
    prep = _readings_prepared(spark, base_dir)
    cands = _index_candidates(MEASUREMENTS, all_candidates(MEASUREMENTS))
    try:
        stats = evaluate_candidates(prep, cands, Soft(0.8), plan="frequency")
    finally:
        prep.unpersist()
    rows = []
    for cand in cands:
        s = stats[cand]
        total = s["total"] or 0
        rows.append((*_name(MEASUREMENTS, cand),
                     (s["sum_top"] / total) if total else None,
                     s["min_share"] if total else None))
    return spark.createDataFrame(rows, "lhs string, rhs string, confidence double, min_share double")


def soft_fd_tau_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holding and minimal soft dependencies for a range of shares ``tau``.

    The frequency statistics are computed once; each ``tau`` then needs only
    the per-group shares, so every group's commonest-value share is reduced to
    the count of groups below each ``tau`` in the same pass.
    """
    prep = _readings_prepared(spark, base_dir)
    cands = _index_candidates(MEASUREMENTS, all_candidates(MEASUREMENTS))
    try:
        stats = evaluate_candidates(prep, cands, _TauProfile(TAU_PROFILE), plan="frequency")
    finally:
        prep.unpersist()
    rows = []
    for j, tau in enumerate(TAU_PROFILE):
        holding = {c for c in cands if stats[c][f"fail_at_{j}"] == 0}
        minimal = [c for c in holding
                   if not any((sub, c[1]) in holding
                              for k in range(1, len(c[0]))
                              for sub in combinations(c[0], k))]
        rows.append((float(tau), len(holding), len(minimal)))
    return spark.createDataFrame(rows, "tau double, holding bigint, minimal bigint")


class _TauProfile(Soft):
    """Soft test evaluated at several shares in one pass (internal to the profile)."""

    def __init__(self, taus):
        super().__init__(tau=max(taus))
        self.taus = taus

    def frequency_checks(self, top, total):
        return {f"fail_at_{j}": top >= F.lit(Decimal(str(t))) * total
                for j, t in enumerate(self.taus)}


def delta_min_tolerance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest tolerance at which each numeric delta candidate would hold.

    The largest per-group spread, in exact decimal at nine places; NaN is
    ignored like NULL.
    """
    df = readings(spark, base_dir)
    dtypes = dict(df.dtypes)
    numeric = [c for c in MEASUREMENTS if dtypes[c] not in ("timestamp", "timestamp_ntz")]
    values = {c: F.when(~F.isnan(F.col(c)), F.col(c)) if dtypes[c] == "double" else F.col(c)
              for c in numeric}
    prep = evidence.prepare(df, MEASUREMENTS, rhs_values=values)
    cands = _index_candidates(MEASUREMENTS, all_candidates(MEASUREMENTS, rhs_filter=lambda r: r in numeric))
    try:
        stats = evaluate_candidates(prep, cands, Delta(0.1), plan="extremes", with_metric=True)
    finally:
        prep.unpersist()
    rows = [(*_name(MEASUREMENTS, c), stats[c]["metric"]) for c in cands]
    return spark.createDataFrame(rows, "lhs string, rhs string, min_delta decimal(30,9)")


def delta_boundary_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates holding with decimal spread <= 0.1 but failing with double spread < 0.1."""
    df = readings(spark, base_dir)
    dtypes = dict(df.dtypes)
    numeric = [c for c in MEASUREMENTS if dtypes[c] not in ("timestamp", "timestamp_ntz")]
    cands = all_candidates(MEASUREMENTS, rhs_filter=lambda r: r in numeric)
    prep = evidence.prepare(df, MEASUREMENTS)
    idx = _index_candidates(MEASUREMENTS, cands)
    try:
        dec = evaluate_candidates(prep, idx, Delta(0.1), plan="extremes")
        flt = evaluate_candidates(prep, idx, Delta(0.1, arithmetic="float"), plan="extremes")
    finally:
        prep.unpersist()
    rows = [(*_name(MEASUREMENTS, c), len(c[0])) for c in idx
            if dec[c]["holds"] and not flt[c]["holds"]]
    return spark.createDataFrame(rows, "lhs string, rhs string, lhs_size int")


def fd_attribute_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every set of one or two measurement columns, every column it determines.

    Closure under the discovered minimal exact dependencies, applied until
    nothing changes.
    """
    from ..operators.rules import closure
    deps = [(frozenset(r["lhs"].split(",")), r["rhs"])
            for r in minimal_exact_fds(spark, base_dir).collect()]
    rows = []
    for k in (1, 2):
        for s in combinations(MEASUREMENTS, k):
            rows.append((lhs_text(s), lhs_text(closure(s, deps))))
    return spark.createDataFrame(rows, "lhs string, closure string")


# ---------------------------------------------------------------- monthly searches

def _all_exact_verdicts(prep, columns, by_month: bool):
    """Exact verdicts (NULL a value) of every candidate, per month or over all rows."""
    cands = _index_candidates(columns, all_candidates(columns))
    sets = {s for lhs, rhs in cands for s in (lhs, tuple(sorted(lhs + (rhs,))))}
    counts = evidence.group_counts(prep, sorted(sets))
    if not by_month:
        return cands, {c: counts[c[0]] == counts[tuple(sorted(c[0] + (c[1],)))] for c in cands}
    months = sorted({m for (_, (m,)) in counts})
    verdicts = {}
    for m in months:
        for c in cands:
            gx = counts.get((c[0], (m,)), 0)
            gxa = counts.get((tuple(sorted(c[0] + (c[1],))), (m,)), 0)
            verdicts[(c, m)] = gx == gxa
    return cands, verdicts, months


def monthly_fd_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies of each monthly file, and in how many files each appears.

    One pass split by file computes the group counts of every
    column set in every file; verdicts and minimality follow from the counts.
    """
    prep = _readings_prepared(spark, base_dir, by=["file_month"])
    try:
        cands, verdicts, months = _all_exact_verdicts(prep, MEASUREMENTS, True)
    finally:
        prep.unpersist()
    seen: dict = {}
    for m in months:
        for c in cands:
            if not verdicts[(c, m)]:
                continue
            lhs, rhs = c
            if any(verdicts[((sub, rhs), m)] for k in range(1, len(lhs))
                   for sub in combinations(lhs, k)):
                continue
            seen.setdefault(c, []).append(m)
    rows = [(*_name(MEASUREMENTS, c), len(ms), min(ms), max(ms)) for c, ms in seen.items()]
    return spark.createDataFrame(
        rows, "lhs string, rhs string, months bigint, first_month string, last_month string")


def fds_holding_every_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact dependencies that hold inside every monthly file yet fail over all rows."""
    df = readings(spark, base_dir)
    prep = evidence.prepare(df, MEASUREMENTS, by=["file_month"])
    try:
        cands, monthly, months = _all_exact_verdicts(prep, MEASUREMENTS, True)
    finally:
        prep.unpersist()
    prep = evidence.prepare(df, MEASUREMENTS)
    try:
        _, overall = _all_exact_verdicts(prep, MEASUREMENTS, False)
    finally:
        prep.unpersist()
    rows = [(*_name(MEASUREMENTS, c), len(c[0])) for c in cands
            if all(monthly[(c, m)] for m in months) and not overall[c]]
    return spark.createDataFrame(rows, "lhs string, rhs string, lhs_size int")


# ---------------------------------------------------------------- sampling

def sample_refuted_candidates(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                              seed: int = 17) -> DataFrame:
    """Exact candidates refuted by a random ~1% sample of the readings.

    A refutation found in a sample is a refutation of the whole table, so every
    returned candidate fails; which failing candidates are missed depends on
    the sample.
    """
    sample = readings(spark, base_dir).select(MEASUREMENTS).sample(fraction=fraction, seed=seed)
    holding = discover(sample, Exact(), MEASUREMENTS, minimal=False)
    cands = all_candidates(MEASUREMENTS)
    every = spark.createDataFrame([(lhs_text(l), r) for l, r in cands], "lhs string, rhs string")
    return every.join(holding.select("lhs", "rhs"), ["lhs", "rhs"], "left_anti")
