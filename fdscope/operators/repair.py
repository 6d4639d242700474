"""Repairs along soft dependencies: rows off their group's usual value, and missing cells filled with it."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import cleaning


def usual_values(df: DataFrame, lhs: str, rhs: str) -> DataFrame:
    """Each group's commonest ``rhs`` value (NULL counting), its count and the group size.

    Ties go to the smallest non-NULL value.  Pair counts are combined map-side
    first, so the per-group pick reads one row per distinct value.
    """
    pairs = df.groupBy(lhs, rhs).agg(F.count(F.lit(1)).alias("n"))
    v = F.col(rhs)
    # order: more rows first, then a non-NULL value, then the smaller value
    rank = F.struct(F.col("n"), v.isNotNull(), -v)
    return (pairs.groupBy(lhs)
            .agg(F.max_by(v, rank).alias(f"usual_{rhs}"), F.max("n").alias("top"),
                 F.sum("n").alias("total")))


def rows_off_usual_value(df: DataFrame, lhs: str, rhs: str, tau: float,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Rows of groups whose usual value covers ``>= tau`` but whose own value differs.

    The per-group table has one row per group and is joined back on ``lhs``;
    adaptive execution broadcasts it when its measured size allows and splits
    a skewed group otherwise.
    """
    usual = usual_values(df, lhs, rhs)
    usual = usual.where(F.col("top") >= F.lit(Decimal(str(tau))) * F.col("total"))
    joined = df.join(usual.select(lhs, f"usual_{rhs}"), lhs)
    return (joined.where(~F.col(rhs).eqNullSafe(F.col(f"usual_{rhs}")))
            .select(*keep, lhs, rhs, f"usual_{rhs}"))


#: parts that the rows of one key are dealt to when usual values are joined back
KEY_PARTS = 32


def frequent_values(df: DataFrame, key: str, columns: Sequence[str], min_share: float = 0.8) -> DataFrame:
    """Each key's usual value of every column: ``key`` and ``usual_<column>``.

    The usual value is the commonest one that isn't missing (NULL or NaN), if it
    covers ``min_share`` of the key's rows that have a value, else NULL.  All
    columns are counted in one aggregate of (key, column, value) rows, which each
    task sums up before the shuffle, so a hot key costs little.
    """
    present = {c: ~flag for c, flag in cleaning.missing_flags(df.select(*columns))}
    cells = F.array(*[F.struct(F.lit(i).alias("_column"), *[
        F.when(present[c], F.col(c)).alias(f"_v{j}") if i == j else F.lit(None).cast(df.schema[c].dataType).alias(f"_v{j}")
        for j, c in enumerate(columns)]) for i, _ in enumerate(columns)])
    values = [f"_v{j}" for j in range(len(columns))]
    counts = (df.select(F.col(key), F.inline(cells)).where(F.coalesce(*[F.col(v).cast("string") for v in values]).isNotNull())
              .groupBy(key, "_column", *values).count())
    tops = counts.groupBy(key, "_column").agg(F.max(F.struct("count", *values)).alias("top"), F.sum("count").alias("total"))
    usual = F.col("top.count") >= F.lit(Decimal(str(min_share))) * F.col("total")
    return tops.groupBy(key).agg(*[
        F.max(F.when((F.col("_column") == j) & usual, F.col(f"top._v{j}"))).alias(f"usual_{c}")
        for j, c in enumerate(columns)])


def fill_with_usual_values(df: DataFrame, key: str, columns: Sequence[str], min_share: float = 0.8) -> DataFrame:
    """Fill missing cells of ``columns`` with the key's usual value; ``filled`` names the columns filled.

    Values that are present never change, and cells stay missing where a key has no
    usual value.  Only rows with a missing cell are joined to the usual values, and
    the rows of one key are dealt to several tasks.
    """
    missing = {c: flag for c, flag in cleaning.missing_flags(df) if c in columns}
    incomplete = reduce(lambda a, b: a | b, missing.values())
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(KEY_PARTS)).cast("int")
    usual = (frequent_values(df, key, columns, min_share).withColumnRenamed(key, "_key")
             .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)))))
    rows = df.where(incomplete).withColumn("_row_part", part)
    joined = rows.join(usual, (F.col("_row_part") == F.col("_part")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    fills = {c: missing[c] & F.col(f"usual_{c}").isNotNull() for c in columns}
    filled = joined.select(
        *[F.when(fills[c], F.col(f"usual_{c}")).otherwise(F.col(c)).alias(c) if c in fills else F.col(f"`{c}`")
          for c in df.columns],
        F.concat_ws(",", *[F.when(fills[c], F.lit(c)) for c in columns]).alias("filled"))
    return df.where(~incomplete).withColumn("filled", F.lit("")).unionByName(filled)
