"""Column profiles and file timeliness: cheap passes that size and steer a search."""

from __future__ import annotations

from itertools import combinations
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans import evidence

#: log2 of HLL sketch buckets: 2^14 buckets give a relative standard error near 0.8%
SKETCH_LG_K = 14


def _combination_hash(columns: Sequence[str]):
    """A 64-bit hash of a value combination in which NULL is a value of its own.

    Spark's hash skips NULL inputs, so each column's NULL flag is hashed too;
    otherwise (NULL, 1) and (1, NULL) would hash alike.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(*[c.isNull() for c in cols], *cols)


def _sketch_count(hashed) -> object:
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_LG_K)).cast("double")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL and NaN cells, distinct non-NULL values, constant and unique flags.

    Distinct counts come from one pass (a NULL is one group, NaN
    one value); NULL/NaN cells and the row count from one plain aggregate.
    """
    columns = list(df.columns if columns is None else columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    prep = evidence.prepare(df, columns)
    try:
        groups = evidence.group_counts(prep, [(i,) for i in range(len(columns))])
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(columns):
            col = F.col(f"c{i}")
            aggs.append(F.count_if(col.isNull()).alias(f"nulls{i}"))
            floating = isinstance(types[c], (T.DoubleType, T.FloatType))
            aggs.append((F.count_if(F.isnan(col)) if floating else F.lit(0).cast("bigint"))
                        .alias(f"nans{i}"))
        totals = prep.df.agg(*aggs).collect()[0]
    finally:
        prep.unpersist()
    rows = []
    for i, c in enumerate(columns):
        g, nulls = groups[(i,)], totals[f"nulls{i}"]
        distinct = g - (1 if nulls else 0)
        rows.append((c, nulls, totals[f"nans{i}"], distinct, g <= 1, g == totals["rows"]))
    return df.sparkSession.createDataFrame(
        rows, "column string, nulls bigint, nans bigint, distinct_values bigint, "
              "constant boolean, unique boolean")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Sketch estimate of each column's distinct non-NULL values, all columns in one pass.

    Values are hashed to 64 bits (NaN hashes as one value) and fed to
    DataSketches HLL sketches, which stay exact-sized for small cardinalities.
    """
    columns = list(df.columns if columns is None else columns)
    est = df.agg(*[_sketch_count(F.when(F.col(f"`{c}`").isNotNull(),
                                        F.xxhash64(F.col(f"`{c}`")))).alias(f"e{i}")
                   for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"e{i}").alias("distinct_estimate"))
                     for i, c in enumerate(columns)])
    return est.select(F.inline(rows))


def approx_group_counts(df: DataFrame, columns: Sequence[str], max_size: int = 3) -> DataFrame:
    """Sketch estimate of the distinct combinations of every set of 1..``max_size`` columns.

    NULL is a value.  One pass, one sketch per set: it sizes and orders a search
    before it runs, with no shuffle beyond merging the sketches.
    """
    sets = [s for k in range(1, max_size + 1) for s in combinations(columns, k)]
    est = df.agg(*[_sketch_count(_combination_hash(s)).alias(f"e{j}") for j, s in enumerate(sets)])
    rows = F.array(*[F.struct(F.lit(",".join(sorted(s))).alias("lhs"),
                              F.col(f"e{j}").alias("groups_estimate"))
                     for j, s in enumerate(sets)])
    return est.select(F.inline(rows))


#: column sets sketched in one grouped aggregate; Spark sorts the rows when a task holds over 128 groups
SKETCHES_AT_ONCE = 120


def search_plan(df: DataFrame, columns: Sequence[str] | None = None, max_size: int = 3) -> DataFrame:
    """The column sets that each level of a search tests, ordered by their estimated groups.

    Columns: ``level`` (columns in the set), ``lhs``, ``candidates`` (columns outside
    the set), ``groups_estimate``, ``position`` from 1 within the level by ascending
    estimate, and ``level_groups_estimate``, the level's sum: what it shuffles.
    Sets are rows of a grouped aggregate, not expressions, so a wide table's
    thousands of sets need no larger plan.
    """
    columns = list(df.columns if columns is None else columns)
    prep = evidence.prepare(df, columns)
    sets = [s for k in range(1, max_size + 1) for s in combinations(range(len(columns)), k)]
    estimates = dict.fromkeys(sets, 0.0)
    try:
        for first in range(0, len(sets), SKETCHES_AT_ONCE):
            some = sets[first:first + SKETCHES_AT_ONCE]
            for row in evidence.rows_by_set(prep, some).groupBy("sid").agg(_sketch_count("k1").alias("n")).collect():
                estimates[some[row.sid]] = row.n
    finally:
        prep.unpersist()
    rows = []
    for level in range(1, max_size + 1):
        ranked = sorted((n, ",".join(sorted(columns[i] for i in s))) for s, n in estimates.items() if len(s) == level)
        total = float(sum(n for n, _ in ranked))
        rows += [(level, lhs, len(columns) - level, n, place, total) for place, (n, lhs) in enumerate(ranked, 1)]
    return df.sparkSession.createDataFrame(
        rows, "level int, lhs string, candidates int, groups_estimate double, position int, level_groups_estimate double")


def late_rows(df: DataFrame, file_column: str = "file_month", time_column: str = "timestamp") -> DataFrame:
    """Per monthly file: rows, rows whose time lies in an earlier month, and the largest lag.

    ``max_lag_months`` is 0 when no row is late; NULL times count in ``rows`` only.
    """
    fm = F.col(file_column)
    file_index = F.substring(fm, 1, 4).cast("int") * 12 + F.substring(fm, 6, 2).cast("int")
    ts = F.col(time_column)
    row_index = F.year(ts) * 12 + F.month(ts)
    lag = file_index - row_index
    return (df.groupBy(file_column)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lag > 0).alias("late_rows"),
                 F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("int")
                 .alias("max_lag_months")))
