"""Loading, cleaning, typing and profiling jobs over the sensor exports.

Jobs that keep a table write it under the session's shared folder
(``spark.checkpoint.dir``), in a sub-folder keyed by the table folder, and
return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, lookups, placements, profile, repair, spelling
from ..plans.criteria import Exact
from ..plans.discovery import discover, validate
from ..plans.inclusion import join_keys
from ..plans.results import report_lines, write_report
from ..session import location_key, work_path
from ..sources import months as monthly
from ..sources.tables import read_parquet_table, register_table, read_table
from .discovery import MEASUREMENTS, minimal_delta_fds_text, readings, readings_text, station_hours

#: the monthly file the single-month jobs clean
EXAMPLE_MONTH = "2021-03"
#: typed columns of a reading, for casting the text export
READING_TYPES = {"_c0": "bigint", "sensor_id": "bigint", "location": "bigint", "lat": "double",
                 "lon": "double", "timestamp": "timestamp", "pressure": "double",
                 "temperature": "double", "humidity": "double"}


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the readings under a name and read them back through the catalog."""
    register_table(readings(spark, base_dir), "readings")
    return read_table(spark, "readings")


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of each distinct reading row (whole-row repeats removed)."""
    return cleaning.distinct_rows(readings(spark, base_dir))


def dedupe_by_row_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per export row number, removing re-delivered lines."""
    return cleaning.dedupe_by_key(readings(spark, base_dir), ["_c0"])


def limit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 200 readings with the smallest row numbers: a repeatable first slice."""
    return cleaning.limit_rows(readings(spark, base_dir), 200, ["_c0"])


def drop_index_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings without the row-number column."""
    return cleaning.drop_index_column(readings(spark, base_dir))


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with no NULL and no NaN cell."""
    return cleaning.drop_incomplete_rows(readings(spark, base_dir))


def tag_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of one monthly file tagged with its month."""
    rows = monthly.month_rows(readings(spark, base_dir), EXAMPLE_MONTH)
    return cleaning.tag_month(rows, EXAMPLE_MONTH)


def format_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with latitude and longitude as three-decimal text."""
    return cleaning.format_coordinates(readings(spark, base_dir))


def cast_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text export typed by a fixed list; unparseable cells become NULL."""
    return cleaning.cast_columns(readings_text(spark, base_dir), READING_TYPES)


def column_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each text column classified as time, numeric or other from all its values."""
    return cleaning.column_kinds(readings_text(spark, base_dir))


def parse_typed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text export parsed into exact decimals and timestamps for delta tests."""
    return cleaning.parse_typed_columns(readings_text(spark, base_dir))


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monthly file, the rows from earlier months and the largest lag."""
    return profile.late_rows(readings(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, NaN and distinct values per readings column; constant and key flags."""
    return profile.column_profile(readings(spark, base_dir))


def approx_column_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimates of each readings column's distinct values."""
    return profile.approx_distinct_counts(readings(spark, base_dir))


def approx_group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimates of the groups every set of 1 to 3 measurement columns forms."""
    return profile.approx_group_counts(readings(spark, base_dir), MEASUREMENTS, 3)


def incomplete_rows_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the readings into a clean table and a quarantine naming the missing columns."""
    df = readings(spark, base_dir)
    base = work_path(spark, "quarantine", location_key(base_dir))
    cleaning.drop_incomplete_rows(df).write.mode("overwrite").parquet(f"{base}/clean")
    (cleaning.incomplete_rows(df, ["_c0", "file_month"])
     .write.mode("overwrite").parquet(f"{base}/incomplete"))
    return spark.read.parquet(f"{base}/incomplete")


def month_readings_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load one monthly file, clean it and keep it as a table."""
    df = readings(spark, base_dir)
    path = work_path(spark, "months", location_key(base_dir), f"month={EXAMPLE_MONTH}")
    cleaned = monthly.clean_month(monthly.month_rows(df, EXAMPLE_MONTH), EXAMPLE_MONTH)
    cleaned.drop("month").write.mode("overwrite").parquet(path)
    return (spark.read.parquet(path).withColumn("month", F.lit(EXAMPLE_MONTH))
            .select(*monthly.CLEAN_COLUMNS))


def all_months_clean_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean every monthly file and keep them as one table partitioned by month.

    The table persists between runs; a month delivered again replaces its partition.
    """
    df = readings(spark, base_dir)
    path = work_path(spark, "all_months", location_key(base_dir))
    months = [r[0] for r in df.select("file_month").distinct().collect()]
    monthly.write_months(monthly.clean_month(df), path, delivered=months)
    return monthly.read_months(spark, path, months)


def exhaustive_exact_fds_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exact dependency (minimal or not) of one cleaned month, with a text report."""
    df = readings(spark, base_dir)
    cleaned = monthly.clean_month(monthly.month_rows(df, EXAMPLE_MONTH), EXAMPLE_MONTH)
    deps = discover(cleaned, Exact(nulls="ignore"), monthly.CLEAN_COLUMNS, minimal=False)
    deps = deps.select("lhs", "rhs", "lhs_size",
                       F.concat_ws(" -> ", "lhs", "rhs").alias("dependency"))
    write_report(deps.select("dependency"),
                 work_path(spark, "reports", location_key(base_dir), f"exhaustive_{EXAMPLE_MONTH}"),
                 none_message="no dependency found")
    return deps


def soft_fd_repair_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows disagreeing with their sensor's usual location where that location covers >= 80%."""
    return repair.rows_off_usual_value(readings(spark, base_dir), "sensor_id", "location", 0.8,
                                keep=["_c0"])


def fill_missing_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with missing sites and coordinates filled from their sensor's usual position."""
    return repair.fill_with_usual_values(readings(spark, base_dir), "sensor_id", ["location", "lat", "lon"], 0.8)


def station_hours_lookup_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a lookup table for every column of the hourly table that determines others."""
    df = station_hours(spark, base_dir)
    determined = lookups.determined_columns(discover(df, Exact(), max_lhs=1))
    folder = work_path(spark, "lookup_tables", location_key(base_dir))
    lookups.write_lookup_tables(df, determined, folder)
    return lookups.lookup_savings(df, determined, folder)


def fds_hidden_by_spelling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal exact dependencies of the hourly table that hold only once spellings are mended.

    Keeps the mended table and the replaced spellings.  ``broken_groups`` counts the groups
    that break the dependency in the table as given.
    """
    df = station_hours(spark, base_dir)
    folder = work_path(spark, "spellings", location_key(base_dir))
    spelling.replaced_spellings(df).write.mode("overwrite").parquet(f"{folder}/replaced")
    spelling.replace_spellings(df, spark.read.parquet(f"{folder}/replaced")) \
        .write.mode("overwrite").parquet(f"{folder}/mended")
    found = discover(spark.read.parquet(f"{folder}/mended"), Exact()).select("lhs", "rhs").collect()
    given = validate(df, [(r["lhs"].split(","), r["rhs"]) for r in found], Exact())
    return given.where("not holds").select("lhs", "rhs", "lhs_size", F.col("failing").alias("broken_groups"))


def join_keys_across_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns on which the readings, the sensor registry and the hourly table can be joined."""
    return join_keys({"readings": cleaning.drop_index_column(readings(spark, base_dir)),
                      "sensor_sites": read_parquet_table(spark, base_dir, "sensor_sites"),
                      "station_hours": station_hours(spark, base_dir)})


def sensor_placement_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each sensor stood and when, with the readings that the registry doesn't explain."""
    return placements.placement_history(readings(spark, base_dir),
                                        read_parquet_table(spark, base_dir, "sensor_sites"))


def delta_fds_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each column of the text export parses, what doesn't, and the delta dependencies it allows.

    Rows ``column, item, value, rows, share``: one ``parsed`` row per column with its
    kind; a ``failed`` row per distinct text that doesn't parse; and a ``dependency``
    row per minimal delta dependency with the column on the right.
    """
    df = cleaning.drop_index_column(readings_text(spark, base_dir))
    kinds = cleaning.column_kinds(df).collect()
    failed = cleaning.failing_texts(df, {r["column"]: r["kind"] for r in kinds})
    columns = spark.createDataFrame([(r["column"], r["kind"], r["checked"]) for r in kinds],
                                    "column string, kind string, checked bigint")
    share = F.col("rows") / F.when(F.col("checked") > 0, F.col("checked"))
    failures = failed.groupBy("column").agg(F.sum("rows").alias("failing"))
    parsed = columns.join(failures, "column", "left").withColumn(
        "rows", F.col("checked") - F.coalesce("failing", F.lit(0)))
    allowed = minimal_delta_fds_text(spark, base_dir)
    return (parsed.select("column", F.lit("parsed").alias("item"), F.col("kind").alias("value"), "rows", share.alias("share"))
            .union(failed.join(F.broadcast(columns), "column")
                   .select("column", F.lit("failed"), "value", "rows", share))
            .union(allowed.select("rhs", F.lit("dependency"), "lhs", F.lit(None).cast("bigint"),
                                  F.lit(None).cast("double"))))


# Reference SQL (DuckDB) stating what some of these jobs return; the tests compare them.

DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM readings"

ONE_ROW_PER_ROW_NUMBER_SQL = """
SELECT * FROM readings QUALIFY ROW_NUMBER() OVER (PARTITION BY _c0) = 1
"""

FIRST_200_READINGS_SQL = "SELECT * FROM readings ORDER BY _c0 LIMIT 200"

READINGS_WITHOUT_ROW_NUMBER_SQL = "SELECT * EXCLUDE (_c0) FROM readings"

COMPLETE_READINGS_SQL = """
SELECT * FROM readings
WHERE _c0 IS NOT NULL AND sensor_id IS NOT NULL AND location IS NOT NULL
  AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
  AND timestamp IS NOT NULL AND pressure IS NOT NULL AND NOT isnan(pressure)
  AND temperature IS NOT NULL AND NOT isnan(temperature)
  AND humidity IS NOT NULL AND NOT isnan(humidity) AND file_month IS NOT NULL
"""

MARCH_FILE_TAGGED_SQL = """
SELECT *, '2021-03' AS month FROM readings WHERE file_month = '2021-03'
"""

LATE_ROWS_PER_FILE_SQL = """
WITH r AS (
  SELECT file_month,
         CAST(substr(file_month, 1, 4) AS INT) * 12 + CAST(substr(file_month, 6, 2) AS INT)
           - (year(timestamp) * 12 + month(timestamp)) AS lag
  FROM readings)
SELECT file_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 0) AS late_rows,
       CAST(COALESCE(MAX(lag) FILTER (WHERE lag > 0), 0) AS INT) AS max_lag_months
FROM r GROUP BY file_month
"""

POSITIONS_FILLED_SQL = """
WITH cells AS (
  SELECT sensor_id, 'location' AS c, CAST(location AS DOUBLE) AS v FROM readings
  UNION ALL SELECT sensor_id, 'lat', lat FROM readings
  UNION ALL SELECT sensor_id, 'lon', lon FROM readings),
counts AS (
  SELECT sensor_id, c, v, COUNT(*) AS n FROM cells WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
usual AS (
  SELECT sensor_id, c, arg_max(v, n) AS v FROM counts GROUP BY sensor_id, c HAVING MAX(n) * 10 >= SUM(n) * 8),
wide AS (
  SELECT sensor_id, MAX(v) FILTER (c = 'location') AS location, MAX(v) FILTER (c = 'lat') AS lat,
         MAX(v) FILTER (c = 'lon') AS lon
  FROM usual GROUP BY sensor_id)
SELECT r._c0, r.sensor_id, COALESCE(r.location, CAST(w.location AS BIGINT)) AS location,
       CASE WHEN r.lat IS NULL OR isnan(r.lat) THEN COALESCE(w.lat, r.lat) ELSE r.lat END AS lat,
       CASE WHEN r.lon IS NULL OR isnan(r.lon) THEN COALESCE(w.lon, r.lon) ELSE r.lon END AS lon,
       r.timestamp, r.pressure, r.temperature, r.humidity, r.file_month,
       concat_ws(',', CASE WHEN r.location IS NULL AND w.location IS NOT NULL THEN 'location' END,
                 CASE WHEN (r.lat IS NULL OR isnan(r.lat)) AND w.lat IS NOT NULL THEN 'lat' END,
                 CASE WHEN (r.lon IS NULL OR isnan(r.lon)) AND w.lon IS NOT NULL THEN 'lon' END) AS filled
FROM readings r LEFT JOIN wide w ON r.sensor_id IS NOT DISTINCT FROM w.sensor_id
"""
