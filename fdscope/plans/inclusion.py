"""Join keys: columns of one table whose values always occur in columns of another.

All values of all tables meet once per level, as 128-bit keys grouped with the column
sequences that hold them.  A key is counted per sequence before the shuffle, so a value that
fills a third of a table costs one row per task, and a key's group holds at most one row
per sequence.  A candidate holds when as many keys lie in both its sides as in its child.
Larger candidates are built from smaller ones that hold.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .evidence import spread

JOIN_KEYS_TYPE = ("child_table string, child_columns string, parent_table string, parent_columns string, "
                  "combinations bigint, max_matches bigint")

#: a table and some of its columns, in order
Sequence = tuple[str, tuple[str, ...]]


def _family(dtype: T.DataType) -> str | None:
    """Types whose values may be partners; None for nested types, which are no keys."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return None
    return "integer" if isinstance(dtype, T.IntegralType) else dtype.simpleString()


def _code(name: str, dtype: T.DataType, salt: int) -> Column:
    """A 64-bit code of a value, equal for equal values of a family; NULL for NULL and NaN."""
    value = F.col(f"`{name}`")
    present = value.isNotNull()
    if isinstance(dtype, T.IntegralType):
        value = value.cast("bigint")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        present, value = present & ~F.isnan(value), value + F.lit(0.0).cast(dtype)  # -0.0 equals 0.0
    return F.when(present, F.xxhash64(F.lit(salt), value))


def _keys(df: DataFrame, wanted: list[tuple[int, tuple[str, ...]]]) -> DataFrame:
    """``seq, k1, k2`` for every row and wanted column sequence without NULL or NaN."""
    used = sorted({c for _, columns in wanted for c in columns})
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = spread(df.select(*[F.col(f"`{c}`") for c in used])).select(
        *[F.array(*[_code(c, types[c], salt) for c in used]).alias(f"p{salt}") for salt in (1, 2)])
    size = len(wanted[0][1])
    places = F.array(*[F.struct(F.lit(n).alias("seq"), F.array(*[F.lit(used.index(c)) for c in columns]).alias("at"))
                       for n, columns in wanted])
    rows = rows.select("*", F.explode(places).alias("s"))
    parts = [[F.get(f"p{salt}", F.get("s.at", F.lit(j))) for j in range(size)] for salt in (1, 2)]
    return rows.where(reduce(lambda a, b: a & b, [part.isNotNull() for part in parts[0]])).select(
        "s.seq", F.xxhash64(*parts[0]).alias("k1"), F.xxhash64(*parts[1]).alias("k2"))


def _matches(tables: Mapping[str, DataFrame], candidates: list[tuple[Sequence, Sequence]]) -> list[tuple]:
    """The candidates that hold, each with the child's distinct keys and the most parent rows of one."""
    sequences = {s: n for n, s in enumerate(dict.fromkeys(s for pair in candidates for s in pair))}
    stacked = [_keys(df, [(n, columns) for (table, columns), n in sequences.items() if table == name])
               for name, df in tables.items() if any(table == name for table, _ in sequences)]
    held = (reduce(DataFrame.union, stacked).groupBy("k1", "k2", "seq").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("k1", "k2").agg(F.collect_list(F.struct("seq", "rows")).alias("held")))
    asked = {(sequences[child], sequences[parent]): (child, parent) for child, parent in candidates}
    pairs = held.sparkSession.createDataFrame(
        sorted({*asked, *((child, child) for child, _ in asked)}), "child int, parent int")
    counts = (held.select(F.explode("held.seq").alias("child"), "held")
              .select("child", F.explode("held").alias("p"))
              .select("child", F.col("p.seq").alias("parent"), F.col("p.rows").alias("rows"))
              .join(F.broadcast(pairs), ["child", "parent"])  # as many rows as there are candidates
              .groupBy("child", "parent").agg(F.count(F.lit(1)).alias("keys"), F.max("rows").alias("most")))
    found = {(r["child"], r["parent"]): (r["keys"], r["most"]) for r in counts.collect()}
    return [(*sides, *found[pair]) for pair, sides in asked.items()
            if pair in found and found[pair][0] == found[pair[0], pair[0]][0]]


def join_keys(tables: Mapping[str, DataFrame], max_columns: int = 3) -> DataFrame:
    """Keys of up to ``max_columns`` columns on which one table's rows always find another's.

    Partners have the same type, whole numbers of any width counting as one.  Rows with NULL or
    NaN in a key are left out, and a child without any other rows has no keys.  Columns:
    ``child_table``, ``child_columns`` (ascending), ``parent_table``, ``parent_columns`` (in their
    partners' order), ``combinations`` (the child's distinct ones) and ``max_matches`` (the most
    parent rows that share one of them).
    """
    families = {name: {f.name: _family(f.dataType) for f in df.schema.fields} for name, df in tables.items()}
    candidates = [((child, (c,)), (parent, (p,))) for child in tables for parent in tables if child != parent
                  for c, kind in families[child].items() for p, other in families[parent].items()
                  if kind and kind == other]
    out = []
    for size in range(1, max_columns + 1):
        found = _matches(tables, candidates) if candidates else []
        out += [(child[0], ",".join(child[1]), parent[0], ",".join(parent[1]), keys, most)
                for child, parent, keys, most in found]
        candidates = _larger([(child, parent) for child, parent, *_ in found], size + 1)
    return next(iter(tables.values())).sparkSession.createDataFrame(out, JOIN_KEYS_TYPE)


def _larger(found: list[tuple[Sequence, Sequence]], size: int) -> list[tuple[Sequence, Sequence]]:
    """Candidates of ``size`` column pairs, all of whose parts of one pair fewer were found."""
    by_tables: dict[tuple[str, str], set[tuple]] = {}
    for (child, ours), (parent, theirs) in found:
        by_tables.setdefault((child, parent), set()).add(tuple(zip(ours, theirs)))
    out = []
    for (child, parent), smaller in by_tables.items():
        singles = sorted({pair for part in smaller for pair in part})
        for part in sorted(smaller):
            for pair in singles:
                whole = (*part, pair)
                if (pair[0] > part[-1][0] and len({p for _, p in whole}) == size
                        and all(some in smaller for some in combinations(whole, size - 1))):
                    out.append(((child, tuple(c for c, _ in whole)), (parent, tuple(p for _, p in whole))))
    return out
