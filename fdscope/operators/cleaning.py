"""Cleaning and typing steps applied before a dependency search."""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text

#: name Spark gives an unnamed first CSV column: the export's row number
INDEX_COLUMN = "_c0"


def drop_index_column(df: DataFrame, name: str = INDEX_COLUMN) -> DataFrame:
    """Remove the row-number column, which would otherwise be a key determining everything."""
    return df.drop(name)


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing_flags(df: DataFrame) -> list[tuple[str, Column]]:
    """For every column, a flag that is true where the cell is NULL or NaN."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        flag = c.isNull() | F.isnan(c) if _is_floating(f.dataType) else c.isNull()
        out.append((f.name, flag))
    return out


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no NULL in any column and no NaN in any floating column."""
    flags = [flag for _, flag in missing_flags(df)]
    if not flags:
        return df
    return df.where(~reduce(lambda a, b: a | b, flags))


def incomplete_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows with a NULL or NaN cell, with ``reason`` naming those columns in table order."""
    flags = missing_flags(df)
    reason = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags])
    any_missing = reduce(lambda a, b: a | b, [flag for _, flag in flags])
    return df.where(any_missing).select(*keep, reason.alias("reason"))


def tag_month(df: DataFrame, month: str, name: str = "month") -> DataFrame:
    """Add a constant month column."""
    return df.withColumn(name, F.lit(month))


def format_coordinates(df: DataFrame, columns: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """Replace coordinates with three-decimal text so nearly equal positions group together."""
    return df.withColumns({c: text.three_decimals(c) for c in columns})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select ``types``' columns from text, typed as ``bigint``, ``double`` or ``timestamp``.

    Values are trimmed; text that does not parse as the type becomes NULL.
    """
    parsers = {"bigint": text.text_to_bigint, "double": text.text_to_double,
               "timestamp": text.text_to_timestamp}
    return df.select([parsers[t](F.col(f"`{c}`")).alias(c) for c, t in types.items()])


def column_kinds(df: DataFrame, columns: Sequence[str] | None = None,
                 threshold: float = 0.95) -> DataFrame:
    """Classify text columns as ``time``, ``numeric`` or ``other`` from all their values.

    Over the trimmed, non-empty values of a column (``checked``), ``times`` and
    ``numbers`` count the values matching the time and number patterns; a kind
    applies when its count reaches ``threshold`` of ``checked``.  One pass, one
    row of counts; the result has one row per column.
    """
    columns = list(df.columns if columns is None else columns)
    aggs = []
    for i, c in enumerate(columns):
        t = text.trimmed(F.col(f"`{c}`"))
        aggs += [F.count(t).alias(f"k{i}"),
                 F.count_if(text.is_time_text(t)).alias(f"t{i}"),
                 F.count_if(text.is_number_text(t)).alias(f"n{i}")]
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"k{i}").alias("checked"),
                              F.col(f"t{i}").alias("times"), F.col(f"n{i}").alias("numbers"))
                     for i, c in enumerate(columns)])
    share = F.lit(threshold)
    kind = (F.when((F.col("checked") > 0) & (F.col("times") >= share * F.col("checked")), "time")
            .when((F.col("checked") > 0) & (F.col("numbers") >= share * F.col("checked")), "numeric")
            .otherwise("other"))
    return (counts.select(F.inline(rows))
            .select("column", kind.alias("kind"), "checked", "times", "numbers"))


def parse_typed_columns(df: DataFrame, time_columns: Sequence[str] = ("timestamp",),
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Parse text into exact decimals, and ``time_columns`` into timestamps, for delta tests.

    Times must be exactly ``yyyy-MM-ddTHH:mm:ss``; numbers the plain decimal
    pattern, rounded half up at nine places.  Anything else becomes NULL.
    """
    columns = list(df.columns if columns is None else columns)
    return df.select([
        (text.text_to_timestamp(F.col(f"`{c}`"), strict=True) if c in time_columns
         else text.text_to_decimal(F.col(f"`{c}`"))).alias(c)
        for c in columns])


def kind_values(column: str, kind: str) -> Column | None:
    """The values a delta test reads from a text column of the given kind, or None."""
    c = F.col(f"`{column}`")
    if kind == "time":
        return text.text_to_timestamp(c)
    if kind == "numeric":
        return text.text_to_decimal(c)
    return None


def failing_texts(df: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Every distinct text that doesn't parse as its column's kind: ``column``, ``value``, ``rows``.

    In columns of kind ``other`` a text fails when it is neither a time nor a number.
    NULL and blank cells are no texts.  All columns are counted in one pass, each
    task summing up its own rows first.
    """
    cells = []
    for c, kind in kinds.items():
        value = text.trimmed(F.col(f"`{c}`"))
        is_time, is_number = text.text_to_timestamp(value).isNotNull(), text.is_number_text(value)
        parses = {"time": is_time, "numeric": is_number}.get(kind, is_time | is_number)
        cells.append(F.struct(F.lit(c).alias("column"), F.when(value.isNotNull() & ~parses, F.col(f"`{c}`")).alias("value")))
    if not cells:
        return df.sparkSession.createDataFrame([], "column string, value string, rows bigint")
    return (df.select(F.inline(F.array(*cells))).where("value is not null")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL, NaN equals NaN)."""
    return df.distinct()


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for re-deliveries that repeat a whole line under the same key."""
    return df.dropDuplicates(list(keys))


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a repeatable slice (a top-n sort, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
