"""Splitting a wide table into lookup tables along its dependencies, and putting it together again."""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def determined_columns(deps: DataFrame) -> dict[str, list[str]]:
    """For each single determining column in a dependency table, the sorted columns it determines."""
    found: dict[str, list[str]] = {}
    for r in deps.where("lhs_size = 1").collect():  # at most one row for each pair of columns
        found.setdefault(r["lhs"], []).append(r["rhs"])
    return {x: sorted(columns) for x, columns in found.items()}


def lookup_path(folder: str, determinant: str) -> str:
    return f"{folder}/{quote(determinant, safe='')}"


def write_lookup_tables(df: DataFrame, determined: Mapping[str, Sequence[str]], folder: str) -> None:
    """Write a table of the distinct ``X`` and what it determines for each ``X``, replacing earlier ones.

    One row per ``X`` is enough, since all rows with that ``X`` agree on the rest; so
    the rows meet by ``X`` alone, after each task has dropped its own repeats.
    """
    for x, columns in determined.items():
        (df.select(*[F.col(f"`{c}`") for c in (x, *columns)]).dropDuplicates([x])
         .write.mode("overwrite").parquet(lookup_path(folder, x)))


def restore_columns(df: DataFrame, lookup: DataFrame, determinant: str) -> DataFrame:
    """Join the columns of a lookup table back on its determinant, NULL matching NULL.

    A lookup table grows with the data, so Spark chooses the join and splits hot keys.
    """
    lookup = lookup.withColumnRenamed(determinant, "_determinant")
    return df.join(lookup, F.col(f"`{determinant}`").eqNullSafe(F.col("_determinant"))).drop("_determinant")


def lookup_savings(df: DataFrame, determined: Mapping[str, Iterable[str]], folder: str) -> DataFrame:
    """What each written lookup table holds and how many cells it saves the wide table.

    Columns: ``determinant``, ``determined`` (comma-joined), ``entries`` (its rows) and
    ``cells_saved``.
    """
    spark, total, out = df.sparkSession, df.count(), []
    for x, columns in determined.items():
        entries = spark.read.parquet(lookup_path(folder, x)).count()
        out.append((x, ",".join(columns), entries, (total - entries) * len(list(columns))))
    return spark.createDataFrame(out, "determinant string, determined string, entries bigint, cells_saved bigint")
