"""Per-group evidence tables that show *why* a dependency holds or fails.

Each function takes a DataFrame and column names and returns a DataFrame; all
work is hash aggregation with map-side combining, so hot groups are merged
before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import double_text


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def violating_groups(df: DataFrame, lhs: Sequence[str] | str, rhs: str) -> DataFrame:
    """Groups of ``lhs`` with more than one distinct non-NULL ``rhs`` value.

    Returns the ``lhs`` columns and ``n_values``; NULL right-hand values are ignored.
    """
    lhs = _cols(lhs)
    return (df.groupBy(*lhs).agg(F.count_distinct(F.col(rhs)).alias("n_values"))
            .where(F.col("n_values") > 1))


def rhs_value_sets(df: DataFrame, lhs: Sequence[str] | str, rhs: str,
                   alias: str | None = None) -> DataFrame:
    """The distinct ``rhs`` values of each ``lhs`` group, NULL included, sorted.

    Sorting puts NULL first and NaN after every number.  Values are deduplicated
    per group before they are collected, so an array holds distinct values only.
    """
    lhs = _cols(lhs)
    alias = alias or f"{rhs}_values"
    pairs = df.select(*lhs, F.struct(F.col(rhs).alias("v")).alias("s")).distinct()
    return (pairs.groupBy(*lhs)
            .agg(F.sort_array(F.collect_list("s")).alias("s"))
            .select(*lhs, F.transform("s", lambda x: x["v"]).alias(alias)))


def pair_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count ``n`` of every distinct combination of ``columns`` (NULL is a value)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def conditional_distribution(df: DataFrame, lhs: Sequence[str] | str, rhs: str) -> DataFrame:
    """Each ``rhs`` value's share of the rows of its ``lhs`` group.

    Pair counts are joined to group totals on a NULL-safe key (a NULL ``lhs``
    is one group); both sides are already aggregated, so a hot group is a
    single row of totals.
    """
    lhs = _cols(lhs)
    pairs = pair_frequencies(df, [*lhs, rhs])
    totals = pairs.groupBy(*lhs).agg(F.sum("n").alias("_total")) \
        .select(*[F.col(c).alias(f"_t{i}") for i, c in enumerate(lhs)], "_total")
    cond = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_t{i}")) for i, c in enumerate(lhs)])
    return pairs.join(totals, cond).select(*lhs, rhs, "n",
                                           (F.col("n") / F.col("_total")).alias("share"))


def group_ranges(df: DataFrame, lhs: Sequence[str] | str, rhs: str) -> DataFrame:
    """Smallest and largest non-NULL ``rhs``, their spread and the row count per group.

    NaN orders above every number.  ``lo``, ``hi`` and ``spread`` are NULL for an
    all-NULL group; ``rows`` counts NULL right-hand values too.
    """
    lhs = _cols(lhs)
    return (df.groupBy(*lhs)
            .agg(F.min(rhs).alias("lo"), F.max(rhs).alias("hi"),
                 F.count(F.lit(1)).alias("rows"))
            .select(*lhs, "lo", "hi", (F.col("hi") - F.col("lo")).alias("spread"), "rows"))


def candidate_pairs(df: DataFrame, candidates: Iterable[tuple[Sequence[str] | str, str]]) -> DataFrame:
    """Stack every row once per candidate as ``(lhs, rhs, lhs_value, rhs_value)`` text.

    One scan: each row becomes an array of one struct per candidate, which
    ``inline`` unrolls.  Values are rendered as text so all candidates share one
    type (multi-column left-hand values are comma-joined); NULL stays NULL.
    """
    candidates = [(_cols(lhs), rhs) for lhs, rhs in candidates]
    # each cell becomes text once, however many candidates read it
    text = {c: f"t{i}" for i, c in enumerate(sorted({c for lhs, rhs in candidates for c in (*lhs, rhs)}))}
    structs = []
    for lhs, rhs in candidates:
        lhs_value = F.col(text[lhs[0]]) if len(lhs) == 1 else F.concat_ws(",", *[text[c] for c in lhs])
        structs.append(F.struct(F.lit(",".join(sorted(lhs))).alias("lhs"), F.lit(rhs).alias("rhs"),
                                lhs_value.alias("lhs_value"), F.col(text[rhs]).alias("rhs_value")))
    return df.select([double_text(F.col(c)).alias(t) for c, t in text.items()]).select(F.inline(F.array(*structs)))
