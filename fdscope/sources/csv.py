"""Comma-separated exports: reading with inferred types or as text, and writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: how export files write times: local clock time, no zone
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Options shared by reader and writer: RFC 4180 quoting (a quote is escaped by
# doubling it), spaces kept as written, NULL as an empty field and the empty
# string as a quoted empty field.
_TEXT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_inferred(spark: SparkSession, path: str | list[str],
                      timestamp_format: str = EXPORT_TIME_FORMAT, multi_line: bool = False) -> DataFrame:
    """Read CSV exports with a header, inferring one set of types from all their rows.

    ``multi_line`` allows line breaks inside quoted fields, at the price of one
    task per file.

    Times in ``timestamp_format`` become timestamps without zone, whatever the
    session's zone is; integer columns are widened to ``bigint`` so a file's
    value range never changes the schema.
    """
    schema = _typed_reader(spark, timestamp_format, multi_line).option("inferSchema", "true").csv(path).schema
    return read_csv_typed(spark, path, schema, timestamp_format, multi_line)


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: T.StructType,
                   timestamp_format: str = EXPORT_TIME_FORMAT, multi_line: bool = False) -> DataFrame:
    """Read CSV exports with a header under a known schema, widened as ``read_csv_inferred`` does."""
    wide = {T.IntegerType: T.LongType(), T.ShortType: T.LongType(), T.ByteType: T.LongType(),
            T.TimestampType: T.TimestampNTZType()}
    fields = [T.StructField(f.name, wide.get(type(f.dataType), f.dataType)) for f in schema.fields]
    return _typed_reader(spark, timestamp_format, multi_line).schema(T.StructType(fields)).csv(path)


def _typed_reader(spark: SparkSession, timestamp_format: str, multi_line: bool) -> DataFrameReader:
    return (spark.read.options(**_TEXT_OPTIONS, multiLine=multi_line)
            .option("timestampNTZFormat", timestamp_format)
            .option("timestampFormat", timestamp_format)
            .option("preferDate", "false")
            .option("nanValue", "NaN"))


#: stands in for a quoted empty field while reading, so it cannot turn into NULL
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV export with a header, every column as text exactly as written.

    An unquoted empty field is NULL and a quoted empty field (``""``) is the
    empty string: the reader maps NULL text and empty text to the same value
    by default, so quoted empties pass through a marker first.  ``multi_line``
    allows line breaks inside quoted fields, at the price of one task per file.
    """
    df = (spark.read.options(**_TEXT_OPTIONS, multiLine=multi_line).option("inferSchema", "false")
          .option("nullValue", "").option("emptyValue", _EMPTY_MARK).csv(path))
    return df.select([F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`"))
                      .alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, timestamp_format: str = EXPORT_TIME_FORMAT) -> None:
    """Write ``df`` as a CSV export with a header, replacing ``path``.

    Times are written in ``timestamp_format``; text keeps its spaces, and NULL
    and the empty string stay apart.
    """
    (df.write.mode("overwrite").options(**_TEXT_OPTIONS)
     .option("timestampNTZFormat", timestamp_format)
     .option("timestampFormat", timestamp_format)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .csv(path))
