"""Jobs that keep state between runs: a dependency catalog, resumable searches,
the parameterised search entry point and text reports."""

from __future__ import annotations

import argparse
import sys
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.criteria import Delta, Exact, Soft
from ..plans.discovery import _hadoop_path, check_parameters, discover, path_exists
from ..plans.results import report_lines, write_report
from ..session import input_key, location_key, work_path
from ..operators.cleaning import INDEX_COLUMN
from ..sources.csv import read_csv_inferred, read_csv_strings
from ..sources.months import CLEAN_COLUMNS, load_months
from ..sources.tables import read_table, table_path
from .discovery import MEASUREMENTS, minimal_exact_fds, readings

CATALOG_SCHEMA = T.StructType([
    T.StructField("target", T.StringType(), False),
    T.StructField("lhs", T.StringType(), False),
    T.StructField("rhs", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("first_run", T.IntegerType(), False),
    T.StructField("last_run", T.IntegerType(), False),
    T.StructField("status", T.StringType(), False),
])
KEY = ["target", "lhs", "rhs", "kind"]
#: month up to which the first catalog run reads the readings
FIRST_RUN_LAST_MONTH = "2021-06"


# ------------------------------------------------------------------ dependency catalog

def _snapshots(spark: SparkSession, catalog_dir: str) -> list[int]:
    """Numbers of the complete catalog snapshots (those with a ``_SUCCESS`` marker)."""
    if not path_exists(spark, catalog_dir):
        return []
    p, fs = _hadoop_path(spark, catalog_dir)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The latest complete catalog snapshot (empty when none was written yet)."""
    snaps = _snapshots(spark, catalog_dir)
    if not snaps:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{catalog_dir}/snapshot={snaps[-1]:06d}")


def upsert_catalog(found: DataFrame, catalog_dir: str, run: int, target: str) -> DataFrame:
    """Merge one run's dependencies into the catalog by ``(target, lhs, rhs, kind)``.

    Found keys become ``active`` with ``last_run = run`` and keep the
    ``first_run`` of their first sighting; catalog keys of ``target`` not found
    become ``retired`` and keep their ``last_run``.  The merged catalog is
    written as a new snapshot, so a failed write never damages the previous
    one and readers always see a complete snapshot.  Repeating a run leaves
    the catalog unchanged, also when a newer run has been recorded since.
    """
    spark = found.sparkSession
    current = read_catalog(spark, catalog_dir)
    # runs are recorded on their own, since one that finds nothing leaves no row behind
    runs = f"{catalog_dir}/runs"
    recorded = current.select("target", "last_run")
    if path_exists(spark, runs):
        recorded = recorded.union(spark.read.schema("target string, run int").parquet(runs))
    newest = recorded.where(F.col("target") == target).agg(F.max("last_run")).first()[0]
    if newest is not None and newest > run:
        return current
    seen = found.select(F.lit(target).alias("target"), "lhs", "rhs", "kind").distinct() \
        .withColumn("_found", F.lit(True))
    merged = current.join(seen, KEY, "full_outer")
    in_scope = F.col("target") == target
    hit = F.coalesce(F.col("_found"), F.lit(False))
    merged = merged.select(
        *KEY,
        F.coalesce(F.col("first_run"), F.lit(run)).cast("int").alias("first_run"),
        F.when(hit, F.lit(run)).otherwise(F.col("last_run")).cast("int").alias("last_run"),
        F.when(hit, "active").when(in_scope, "retired").otherwise(F.col("status")).alias("status"))
    snaps = _snapshots(spark, catalog_dir)
    nxt = (snaps[-1] + 1) if snaps else 1
    path = f"{catalog_dir}/snapshot={nxt:06d}"
    merged.write.mode("overwrite").parquet(path)
    if newest != run:
        spark.createDataFrame([(target, run)], "target string, run int").coalesce(1).write.mode("append").parquet(runs)
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def dependency_catalog_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog of minimal exact dependencies after a first-half-year run and a full run."""
    df = readings(spark, base_dir)
    catalog_dir = work_path(spark, "dependency_catalog", location_key(base_dir))
    first = discover(df.where(F.col("file_month") <= FIRST_RUN_LAST_MONTH), Exact(), MEASUREMENTS)
    upsert_catalog(first, catalog_dir, 1, "readings")
    second = discover(df, Exact(), MEASUREMENTS)
    return upsert_catalog(second, catalog_dir, 2, "readings")


# ------------------------------------------------------------------ resumable search

def discovery_resume_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact search that stores each finished level and resumes after a stop."""
    df = readings(spark, base_dir)
    state = work_path(spark, "levels", input_key(df), "minimal_exact")
    return discover(df, Exact(), MEASUREMENTS, state_dir=state)


# ------------------------------------------------------------------ reports

def fd_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies of the readings as ``a,b -> c`` lines, kept as a report."""
    lines = report_lines(minimal_exact_fds(spark, base_dir))
    path = work_path(spark, "reports", location_key(base_dir), "minimal_exact")
    write_report(lines, path, none_message="no dependency found")
    return spark.read.text(f"{path}/lines").select(F.col("value").alias("dependency"))


# ------------------------------------------------------------------ entry point

KINDS = ("exact", "soft", "soft_global", "delta")
#: how the entry job reads its table: files by path, or a catalog table by name
READERS = {
    "parquet": lambda spark, path: spark.read.parquet(path),
    "csv": read_csv_inferred,
    "csv_text": read_csv_strings,
    "table": read_table,
}


def run_discovery_job(spark: SparkSession, table: str, output_dir: str, kind: str = "exact",
                      columns: Sequence[str] | None = None, max_lhs: int = 3,
                      tau: float = 0.8, delta: float = 0.1, nulls: str = "value",
                      source: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Validate parameters, run one search over ``table`` and write its results.

    ``source`` says what ``table`` is: the path of ``parquet`` files, of a ``csv``
    export with inferred types or of one read as text (``csv_text``), or the name
    of a catalog ``table``.  ``multi_line`` allows line breaks in the fields of exports.
    Without ``columns`` all but the export's row number take part.

    Exports and catalog tables can change, or be slow to parse, so the search reads a
    copy of their columns, written to ``<output_dir>/source`` first.

    Writes ``<output_dir>/dependencies`` (Parquet, replacing an earlier run)
    and ``<output_dir>/report`` (text lines and a count line).  Parameters are
    checked against the table's schema before any row is read.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    if source not in READERS:
        raise ValueError(f"source must be one of {tuple(READERS)}, not {source!r}")
    if kind in ("soft", "soft_global") and not (0 < tau <= 1):
        raise ValueError(f"tau must lie in (0, 1], not {tau}")
    if kind == "delta" and delta < 0:
        raise ValueError(f"delta must be non-negative, not {delta}")
    criterion = {"exact": lambda: Exact(nulls), "soft": lambda: Soft(tau),
                 "soft_global": lambda: Soft(tau, scope="table"),
                 "delta": lambda: Delta(delta)}[kind]()
    if source == "table":
        if not spark.catalog.tableExists(table):
            raise ValueError(f"there is no table named {table!r}")
    elif not path_exists(spark, table):
        raise ValueError(f"there is nothing at the path {table!r}")
    df = READERS[source](spark, table, **({"multi_line": multi_line} if source.startswith("csv") else {}))
    columns = check_parameters(df, columns or [c for c in df.columns if c != INDEX_COLUMN], criterion, 1, max_lhs)
    if source != "parquet":
        df.select([F.col(f"`{c}`") for c in columns]).write.mode("overwrite").parquet(f"{output_dir}/source")
        df = spark.read.parquet(f"{output_dir}/source")
    deps = discover(df, criterion, columns, max_lhs=max_lhs)
    deps.write.mode("overwrite").parquet(f"{output_dir}/dependencies")
    write_report(report_lines(spark.read.parquet(f"{output_dir}/dependencies")),
                 f"{output_dir}/report", none_message="no dependency found")
    return spark.read.parquet(f"{output_dir}/dependencies")


def monthly_exports_minimal_fds(spark: SparkSession, template: str, months: Sequence[str],
                                output_dir: str) -> DataFrame:
    """Minimal exact dependencies of a year of monthly CSV exports.

    Each month's file lies at ``template`` with ``{month}`` filled in.  The files are
    cleaned, stacked and kept under ``output_dir``, and so is the dependency table,
    which replaces an earlier run's.
    """
    load_months(spark, template, months).write.mode("overwrite").parquet(f"{output_dir}/readings")
    found = discover(spark.read.parquet(f"{output_dir}/readings"), Exact(), CLEAN_COLUMNS)
    found.select("lhs", "rhs", "lhs_size").write.mode("overwrite").parquet(f"{output_dir}/dependencies")
    return spark.read.parquet(f"{output_dir}/dependencies")


def discovery_entry_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The entry job run with table readings, kind exact and up to three determining columns."""
    table = table_path(base_dir, "readings")
    out = work_path(spark, "entry_job", location_key(base_dir))
    return run_discovery_job(spark, table, out, kind="exact", columns=MEASUREMENTS, max_lhs=3)


def main(argv: Sequence[str] | None = None) -> int:
    """Command line: ``python -m fdscope.jobs.catalog TABLE OUTPUT [--kind ...]``."""
    ap = argparse.ArgumentParser(description="Discover column dependencies of a Parquet table.")
    ap.add_argument("table")
    ap.add_argument("output")
    ap.add_argument("--kind", default="exact", choices=KINDS)
    ap.add_argument("--source", default="parquet", choices=tuple(READERS))
    ap.add_argument("--columns", default=None, help="comma-separated columns (default: all)")
    ap.add_argument("--max-lhs", type=int, default=3)
    ap.add_argument("--tau", type=float, default=0.8)
    ap.add_argument("--delta", type=float, default=0.1)
    ap.add_argument("--nulls", default="value", choices=("value", "ignore"))
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("fdscope-discovery").getOrCreate()
    cols = args.columns.split(",") if args.columns else None
    deps = run_discovery_job(spark, args.table, args.output, args.kind, cols, args.max_lhs,
                             args.tau, args.delta, args.nulls, args.source)
    print(f"{deps.count()} dependencies written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
