"""Monthly export files: load one month, clean it, and keep all months as one table."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import three_decimals
from ..operators import cleaning
from .csv import read_csv_inferred, read_csv_typed

#: columns of a cleaned month, in order; lat and lon become three-decimal text
CLEAN_COLUMNS = ["sensor_id", "location", "timestamp", "pressure", "temperature", "humidity",
                 "month", "lat", "lon"]
CLEAN_SCHEMA = ("sensor_id bigint, location bigint, timestamp timestamp_ntz, pressure double, temperature double, "
                "humidity double, month string, lat string, lon string")


def month_rows(readings: DataFrame, month: str, file_column: str = "file_month") -> DataFrame:
    """The rows of one monthly file; the filter is pushed down to the Parquet scan."""
    return readings.where(F.col(file_column) == month)


def clean_month(rows: DataFrame, month: str | None = None, file_column: str = "file_month") -> DataFrame:
    """Drop incomplete rows, tag the month and format coordinates as text.

    Without ``month`` the tag is taken from each row's file column, which
    cleans every file of a multi-month input in one pass.
    """
    kept = cleaning.drop_incomplete_rows(rows)
    tag = F.lit(month) if month is not None else F.col(file_column)
    return kept.select("sensor_id", "location", "timestamp", "pressure", "temperature",
                       "humidity", tag.alias("month"),
                       *[three_decimals(c).alias(c) for c in ("lat", "lon")])


def load_month(spark: SparkSession, template: str, month: str, schema: T.StructType | None = None) -> DataFrame:
    """Load and clean one month's CSV export, whose path is ``template`` with ``{month}`` filled in.

    Types come from ``schema``, or are inferred from the file itself.
    """
    path = template.format(month=month)
    rows = read_csv_inferred(spark, path) if schema is None else read_csv_typed(spark, path, schema)
    return clean_month(rows, month)


def load_months(spark: SparkSession, template: str, months: Sequence[str]) -> DataFrame:
    """Load, clean and stack the CSV exports of several months.

    Types are inferred once from all files, so a month whose column is empty or
    holds whole numbers only gets the same types as the others.
    """
    if not months:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    schema = read_csv_inferred(spark, [template.format(month=m) for m in months]).schema
    return reduce(DataFrame.unionByName, [load_month(spark, template, m, schema) for m in months])


def write_months(cleaned: DataFrame, path: str, partition: str = "month",
                 delivered: Sequence[str] = ()) -> None:
    """Write cleaned months as one table partitioned by month.

    Dynamic partition overwrite replaces exactly the months present in
    ``cleaned``; a rerun never appends to a month.  A month in ``delivered``
    without clean rows is emptied.  Rows are gathered by month
    as far as their size allows: a large month is written by several tasks.
    """
    if delivered:
        kept = {r[0] for r in cleaned.select(partition).distinct().collect()}
        for month in sorted(set(delivered) - kept):
            cleaned.where(F.col(partition) == month).drop(partition) \
                .write.mode("overwrite").parquet(f"{path}/{partition}={month}")
    (cleaned.hint("rebalance", partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def read_months(spark: SparkSession, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """Read the monthly table back (month as text), optionally pruned to some months."""
    df = (spark.read.option("basePath", path)
          .schema(CLEAN_SCHEMA)
          .parquet(path))
    if months is not None:
        df = df.where(F.col("month").isin(list(months)))
    return df.select(*CLEAN_COLUMNS)
