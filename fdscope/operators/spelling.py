"""Mending text columns whose values are spelled in several ways."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def replaced_spellings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every text to replace: ``column``, ``value``, ``replacement`` and the ``rows`` that hold it.

    Texts are spellings of one value when they are equal without outer spaces and in lower case.
    The commonest spelling in the column replaces the others, the smallest by code point in a tie.
    All columns are counted in one pass, and only distinct texts are compared.
    """
    columns = text_columns(df) if columns is None else list(columns)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in columns]) \
        if columns else F.expr("cast(array() as array<struct<column: string, value: string>>)")
    counts = (df.select(F.explode(cells).alias("cell")).select("cell.*").where("value is not null")
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    spellings = Window.partitionBy("column", F.lower(F.trim("value"))).orderBy(F.desc("rows"), "value")
    return (counts.withColumn("replacement", F.first("value").over(spellings))
            .where("value != replacement").select("column", "value", "replacement", "rows"))


def replace_spellings(df: DataFrame, replaced: DataFrame) -> DataFrame:
    """``df`` with the texts of ``replaced_spellings`` replaced; other cells and NULLs stay."""
    out = df
    for (column,) in replaced.select("column").distinct().collect():  # at most one row per column
        mends = replaced.where(F.col("column") == column).select(
            F.col("value").alias("_value"), F.col("replacement").alias("_replacement"))
        cell = F.col(f"`{column}`")
        out = out.join(mends, cell == F.col("_value"), "left").withColumn(
            column, F.coalesce("_replacement", cell)).drop("_value", "_replacement")
    return out
