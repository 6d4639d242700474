"""The evidence plans that test many candidates in one pass over the rows.

All plans take a :class:`Prepared` input -- the table projected to the columns
of interest under positional aliases ``c0 .. c{n-1}`` -- and a batch of
candidates ``(lhs index tuple, rhs index)``.  Each plan emits every row once
per left-hand set and groups by the set's number and a 128-bit key of the row's
values in that set.  The key has the same width for every set and type, so one
plan serves any mix of columns.  Two different groups share a key with a
probability of about ``groups ** 2 / 2 ** 129``: one in three billion for a
thousand billion groups per set.  NULL is a value and NaN equals NaN.

With ``one_in`` a plan reads only the groups whose key falls in a fixed share of
all keys.  These groups are complete, so one that fails a test refutes its
candidate for the whole table at a fraction of the shuffle.

Only statistics -- at most one row per candidate or set, never growing with the
data -- are collected to the driver.  Every aggregate is algebraic (count, min,
max, sum), so Spark combines map-side before each shuffle and a hot key that
holds a third of the rows costs one partial row per task, not a skewed reducer.

In a large table most groups are small and nothing is combined map-side.  There a
row is shuffled once per *home*, a column shared by many sets, and all sets with
that home are grouped where the row arrives: rows equal in a set are equal in its
home too.  Sets with far fewer groups than a task has rows, and rows whose home value
is very common, keep to the shuffle of combined groups.  The more rows there are, the
fewer homes share a job, and each job's shuffle files go when it ends, so the disk in use
at once doesn't grow with the number of sets.
"""

from __future__ import annotations

import json
import math
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Callable, Iterable, Iterator, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .criteria import Criterion, is_date, is_numeric, is_time

Candidate = tuple[tuple[int, ...], int]

#: column sets per Spark job; bounds what one job shuffles
DEFAULT_SETS_PER_BATCH = 2048

#: rows with one value of a column that a single task may group; smaller tables have no homes
COMMON_ROWS = 100_000
#: sets with at most this many groups are combined map-side
FEW_GROUPS = 5_000
#: so are sets that have, in one task, a group for this many rows or more
ROWS_PER_GROUP = 10
#: groups that a task builds for the rows it gets, over all sets
GROUPS_PER_TASK = 1_000_000
#: rows that one job sends to homes; with more rows than this, each home has a job of its own
ROWS_PER_JOB = 20_000_000
#: rows read to tell common values and how many values a column has
SAMPLE_ROWS = 200_000

_SETS_TYPE = "array<array<struct<sid:int,cols:array<int>,rhs:array<int>>>>"


@dataclass
class Layout:
    """Size of a table and, per column, its number of values in a sample and the codes of common ones.

    ``in_task`` estimates from above how many values of a column one task reads.
    """

    rows: int
    values: list[int]
    common: list[list[int]]
    task_rows: float = 0
    in_task: list[float] = field(default_factory=list)


@dataclass
class Prepared:
    """A table projected to discovery columns under positional aliases."""

    df: DataFrame
    names: list[str]
    dtypes: list[T.DataType]
    rhs_dtypes: dict[int, T.DataType] = field(default_factory=dict)
    by: list[str] = field(default_factory=list)
    _layout: Layout | None = None

    @property
    def layout(self) -> Layout:
        """Measured once.  It decides where rows are grouped, never what a group holds."""
        if self._layout is None:
            parts = self.df.select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()
            rows, n = sum(p["count"] for p in parts), len(self.names)
            self._layout = Layout(rows, [0] * n, [[] for _ in range(n)], rows / max(len(parts), 1), [0] * n)
            if rows > COMMON_ROWS:
                share = min(1.0, SAMPLE_ROWS / rows)
                least = max(COMMON_ROWS, rows / 1000) * share
                codes = F.posexplode(F.array(*[home_code(i) for i in range(n)])).alias("i", "code")
                counts = self.df.sample(share, seed=1).select(codes).groupBy("i", "code").count()
                for row in counts.groupBy("i").agg(
                        F.count(F.lit(1)).alias("values"), F.count_if(F.col("count") == 1).alias("once"),
                        F.collect_list(F.when(F.col("count") >= least, F.col("code"))).alias("common")).collect():
                    self._layout.values[row["i"]] = row["values"]
                    self._layout.common[row["i"]] = row["common"]
                    # past the sample, a row brings a new value at most as often as values were seen once
                    more = max(0.0, self._layout.task_rows / (rows * share) - 1)
                    self._layout.in_task[row["i"]] = row["values"] + more * row["once"]
        return self._layout

    @property
    def by_cols(self) -> list[str]:
        """Aliases of the columns every grouping also splits by (such as a file)."""
        return [f"b{j}" for j in range(len(self.by))]

    def overridden(self, i: int) -> bool:
        return i in self.rhs_dtypes

    def rhs_col(self, i: int) -> str:
        """Column holding the values tested when column ``i`` is the right-hand side."""
        return f"v{i}" if self.overridden(i) else f"c{i}"

    def rhs_dtype(self, i: int) -> T.DataType:
        return self.rhs_dtypes.get(i, self.dtypes[i])

    def comparable(self, i: int) -> Column:
        """Right-hand values for min and max, which run in a hash aggregate on fixed-width
        types only: text and nested values go in as 64-bit hashes, whose equal extremes
        mean equal values."""
        dtype, value = self.rhs_dtype(i), F.col(self.rhs_col(i))
        if is_numeric(dtype) or is_time(dtype) or is_date(dtype) or isinstance(dtype, T.BooleanType):
            return value
        return F.when(value.isNotNull(), F.xxhash64(value))

    def unpersist(self) -> None:
        self.df.unpersist()


def prepare(df: DataFrame, columns: Sequence[str] | None = None, persist: bool = True,
            rhs_values: dict | None = None, by: Sequence[str] = ()) -> Prepared:
    """Project ``df`` to ``columns`` (default: all) under names ``c0..``.

    The source is scanned once, without a join or an aggregate.  Aliasing keeps
    dots, spaces and clashes with helper names harmless.  With ``persist`` the
    projection is kept (memory, spilling to disk) for the levels of one search;
    lost blocks are recomputed from the source, so a source that can return
    other rows each time, such as an unordered ``limit``, should be written to a
    table first where executors may be lost.
    ``rhs_values`` maps a column name to the expression tested when that column
    is the right-hand side (such as parsed text), while grouping keeps the raw
    column.  ``by`` columns split every grouping, so statistics come per value of them.
    """
    columns = list(df.columns if columns is None else columns)
    fields = {f.name: f for f in df.schema.fields}
    unknown = [c for c in columns if c not in fields]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    if len(set(columns)) != len(columns):
        raise ValueError(f"repeated columns: {columns}")
    for c in columns:
        dt = fields[c].dataType
        if isinstance(dt, (T.MapType, T.VariantType)):
            raise ValueError(f"column {c!r} of type {dt.simpleString()} cannot be grouped")
    rhs_values = rhs_values or {}
    exprs = [_flat(c, fields[c].dataType).alias(f"c{i}") for i, c in enumerate(columns)]
    exprs += [rhs_values[c].alias(f"v{i}") for i, c in enumerate(columns) if c in rhs_values]
    exprs += [F.col(f"`{c}`").alias(f"b{j}") for j, c in enumerate(by)]
    projected = spread(df.select(exprs))
    if persist:
        projected = projected.persist(StorageLevel.MEMORY_AND_DISK)
    types = {f.name: f.dataType for f in projected.schema.fields}
    rhs_dtypes = {i: types[f"v{i}"] for i, c in enumerate(columns) if c in rhs_values}
    return Prepared(projected, columns, [fields[c].dataType for c in columns], rhs_dtypes, list(by))


def _flat(name: str, dtype: T.DataType) -> Column:
    """The column itself, or JSON text for nested values, whose hash would skip inner NULLs."""
    value = F.col(f"`{name}`")
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        text = F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"})
        return F.when(value.isNotNull(), text)
    return value


def spread(df: DataFrame) -> DataFrame:
    """``df`` as it is, or dealt out over all cores if it has fewer partitions than those.

    Each row is expanded once per column set, so the work per row is far larger
    than its bytes suggest and a table of a few files would leave cores idle.
    What comes out of a shuffle is left to adaptive execution.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    shuffled = "Exchange hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()
    if shuffled or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(2 * cores)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside delete their shuffle files when they end.

    Otherwise these stay until the garbage collector finds the query, long after a search is over.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _collected(prep: Prepared, sets: list[tuple[int, ...]], size: int, statistics: Callable[..., DataFrame],
               one_in: int = 1, rhs_of: dict | None = None) -> Iterator[tuple[list, list]]:
    """``sets`` in batches, each with the rows of ``statistics(batch, homes)`` for it.

    A batch has at most ``size`` sets, and as many homes as ``ROWS_PER_JOB`` allows.
    """
    with short_lived_shuffles(prep.df.sparkSession):
        for i in range(0, len(sets), size):
            some = sets[i:i + size]
            homes = homes_of(prep, some, rhs_of)
            places = sorted({homes.get(s, -1) for s in some})
            at_once = max(1, ROWS_PER_JOB * one_in // max(prep.layout.rows, 1))
            for j in range(0, len(places), at_once):
                batch = [s for s in some if homes.get(s, -1) in places[j:j + at_once]]
                yield batch, statistics(batch, {s: homes[s] for s in batch if s in homes}).collect()


def value_codes(columns: Sequence[str], salt: int) -> Column:
    """One 64-bit code per column, NULL for NULL."""
    return F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(salt), F.col(c)))
                     for c in columns])


def home_code(i: int) -> Column:
    """A 32-bit code of column ``i`` and the row's value in it, NULL included.

    Values that share a code only meet in one task; groups have keys of their own.
    """
    return F.hash(F.lit(i), F.col(f"c{i}").isNull(), F.col(f"c{i}"))


def homes_of(prep: Prepared, sets: Sequence[tuple[int, ...]], rhs_of: dict | None = None) -> dict:
    """The home of each set whose rows are better not combined before the shuffle."""
    layout = prep.layout
    values, few, held = layout.in_task, layout.task_rows / ROWS_PER_GROUP, 0

    def groups_at_most(s: tuple[int, ...]) -> float:
        # rows are counted per right-hand value where ``rhs_of`` is given
        return math.prod(values[i] for i in s) * max([values[r] for r in (rhs_of or {}).get(s, ())] + [1])
    homes = {}
    for s in sorted(sets, key=groups_at_most) if layout.rows > COMMON_ROWS else ():
        groups = groups_at_most(s)
        held += groups * len((rhs_of or {}).get(s, (0,)))
        if groups > FEW_GROUPS and (groups > few or held > GROUPS_PER_TASK):
            homes[s] = max(s, key=lambda i: layout.values[i])
    return homes


def grouped_by_set(prep: Prepared, sets: Sequence[tuple[int, ...]],
                   group: Callable[[DataFrame, list[str]], DataFrame], one_in: int = 1,
                   rhs_of: dict | None = None, carry: Sequence[Column] = (),
                   read: dict | None = None, homes: dict | None = None) -> DataFrame:
    """``group(rows, key)`` over the rows of ``rows_by_set``, for each set with all rows of a group.

    ``key`` has the columns that ``group`` groups by besides the set's own key.  ``read`` names
    the right-hand columns read for each set; others may be NULL.  ``homes`` are those of
    ``homes_of`` unless given.
    """
    layout, read = prep.layout, read or rhs_of or {}
    homes = homes_of(prep, sets, rhs_of) if homes is None else homes
    combined = [s for s in sets if s not in homes]
    used = sorted(set(homes.values()))
    place = {s: used.index(homes[s]) if s in homes else len(used) for s in sets}
    if not homes:
        return group(rows_by_set(prep, sets, one_in, rhs_of, carry), ["sid"])
    # a row goes to each home once; without a home code its groups are combined map-side
    options = [F.struct(F.lit(n).alias("place"),
                        F.when(~home_code(i).isin(layout.common[i]), home_code(i)).alias("home")
                        if layout.common[i] else home_code(i).alias("home")) for n, i in enumerate(used)]
    if combined:
        options.append(F.struct(F.lit(len(used)).alias("place"), F.lit(None).cast("int").alias("home")))
    dealt = prep.df.select("*", F.inline(F.array(*options)))
    # only the columns that a place reads travel there
    for i in range(len(prep.names)):
        for name, places in ((f"c{i}", {place[s] for s in sets if i in s or i in read.get(s, ())}),
                             (f"v{i}", {place[s] for s in sets if i in read.get(s, ())})):
            if name in prep.df.columns and len(places) <= len(used):
                dealt = dealt.withColumn(name, F.when(F.col("place").isin(*places), F.col(name)))
    entries = sum(len((rhs_of or {}).get(s, (0,))) for s in homes)
    tasks = math.ceil(layout.rows * entries / one_in / GROUPS_PER_TASK)
    cores = prep.df.sparkSession.sparkContext.defaultParallelism
    near = dealt.where(F.col("home").isNotNull() & (F.pmod("home", F.lit(one_in)) == 0)) \
        .repartition(max(tasks, cores), "home")
    found = group(rows_by_set(replace(prep, df=near), sets, 1, rhs_of, [*carry, F.col("home")], place),
                  ["home", "sid"]).drop("home")
    if combined or any(layout.common[i] for i in used):
        rest = replace(prep, df=dealt.where(F.col("home").isNull()))
        found = found.unionByName(group(rows_by_set(rest, sets, one_in, rhs_of, carry, place), ["sid"]))
    return found


def rows_by_set(prep: Prepared, sets: Sequence[tuple[int, ...]], one_in: int = 1,
                 rhs_of: dict | None = None, carry: Sequence[Column] = (),
                 place: dict | None = None) -> DataFrame:
    """Every row once per column set: ``sid`` (place in ``sets``), the ``by`` columns, the
    key ``k1, k2`` of the row's values in the set, ``rhs`` (``rhs_of`` the set) and ``carry``.

    With ``place`` a row is expanded only for the sets whose place its column ``place`` names.
    """
    spec = [[] for _ in range(max(place.values()) + 1 if place else 1)]
    for n, s in enumerate(sets):
        spec[place[s] if place else 0].append(
            {"sid": n, "cols": list(s), "rhs": sorted((rhs_of or {}).get(s, ()))})
    wanted = F.get(F.from_json(F.lit(json.dumps(spec)), _SETS_TYPE), F.col("place") if place else F.lit(0))
    keys = [f"c{i}" for i in range(len(prep.names))]
    rows = prep.df.select(*prep.by_cols, *carry, value_codes(keys, 1).alias("_p"), value_codes(keys, 2).alias("_q"),
                          wanted.alias("_sets"))
    rows = rows.select("*", F.explode("_sets").alias("_s")).drop("_sets")

    def key(codes: str) -> Column:
        # a set shorter than the longest one reads NULL codes past its end
        return F.xxhash64(*[F.coalesce(F.get(F.col(codes), F.get("_s.cols", F.lit(j))), F.lit(0))
                            for j in range(max(map(len, sets)))])
    if one_in > 1:
        rows = rows.where(F.pmod(key("_p"), F.lit(one_in)) == 0)
    return rows.select(F.col("_s.sid").alias("sid"), key("_p").alias("k1"), key("_q").alias("k2"),
                       F.col("_s.rhs").alias("rhs"), *[c for c in rows.columns if c not in ("_p", "_q", "_s")])


# --------------------------------------------------------------------------- count plan

def group_counts(prep: Prepared, sets: Sequence[tuple[int, ...]],
                 sets_per_batch: int = DEFAULT_SETS_PER_BATCH) -> dict:
    """Number of distinct value combinations of every column set in ``sets``.

    Sets absent from the result (empty input) have zero groups.  With ``by``
    columns the keys are ``(set, by values)`` and only present values appear.
    """
    by = prep.by_cols
    sets = sorted(set(sets), key=lambda s: (len(s), s))
    counts = {} if by else {s: 0 for s in sets}

    def statistics(batch: list, homes: dict) -> DataFrame:
        groups = grouped_by_set(prep, batch, lambda rows, key: rows.select(*key, *by, "k1", "k2").distinct(),
                                homes=homes)
        return groups.groupBy("sid", *by).count()

    for batch, rows in _collected(prep, sets, sets_per_batch, statistics):
        for row in rows:
            s = batch[row["sid"]]
            counts[(s, tuple(row[c] for c in by)) if by else s] = row["count"]
    return counts


def _rhs_by_set(candidates: Iterable[Candidate]) -> dict[tuple[int, ...], set[int]]:
    by_set: dict[tuple[int, ...], set[int]] = {}
    for lhs, rhs in candidates:
        by_set.setdefault(lhs, set()).add(rhs)
    return by_set


# ------------------------------------------------------------------------ extremes plan

def extremes_plan(prep: Prepared, candidates: Sequence[Candidate], criterion: Criterion,
                  sets_per_batch: int = DEFAULT_SETS_PER_BATCH, with_metric: bool = False,
                  one_in: int = 1) -> dict[Candidate, dict]:
    """Per group ``min``, ``max``, non-NULL count and row count of each RHS.

    Reduced per candidate to ``groups`` (number of groups), ``failing`` (groups
    failing the criterion), ``exact_fail`` (groups with several values) and, when
    asked, ``metric`` (the largest per-group metric, such as the spread).
    A criterion with a test of its own on the group's values adds that aggregate.
    """
    by_set = _rhs_by_set(candidates)
    out = {c: {"groups": 0, "failing": 0, "metric": None, "exact_fail": 0} for c in candidates}

    def statistics(batch: list, homes: dict) -> DataFrame:
        wanted = sorted({r for s in batch for r in by_set[s]})
        values = [prep.comparable(r).alias(f"r{r}") for r in wanted] \
            + [F.col(prep.rhs_col(r)).alias(f"raw{r}") for r in wanted
               if criterion.value_aggregate(F.lit(None)) is not None]
        aggs, reduced = [F.count(F.lit(1)).alias("rows")], [F.count(F.lit(1)).alias("groups")]
        for r in wanted:
            c, lo, hi, nn = F.col(f"r{r}"), F.col(f"lo{r}"), F.col(f"hi{r}"), F.col(f"nn{r}")
            aggs += [F.min(c).alias(f"lo{r}"), F.max(c).alias(f"hi{r}"), F.count(c).alias(f"nn{r}")]
            own = criterion.value_aggregate(F.col(f"raw{r}"))
            if own is not None:
                aggs.append(own.alias(f"own{r}"))
                ok = F.coalesce(F.col(f"own{r}"), F.lit(False))
            else:
                ok = criterion.extremes_pass(lo, hi, nn, F.col("rows"), prep.rhs_dtype(r), prep.names[r])
            reduced.append(F.count_if(~ok).alias(f"fail{r}"))
            checks = criterion.extremes_checks(lo, hi, nn, F.col("rows"), prep.rhs_dtype(r), prep.names[r])
            reduced += [F.count_if(~check).alias(f"{name}_of{r}") for name, check in checks.items()]
            if not prep.overridden(r):
                one_value = lo.eqNullSafe(hi) & ((nn == 0) | (nn == F.col("rows")))
                reduced.append(F.count_if(~one_value).alias(f"split{r}"))
            if with_metric:
                m = criterion.extremes_metric(lo, hi, prep.rhs_dtype(r), prep.names[r])
                reduced.append(F.max(m).alias(f"metric{r}"))
        groups = grouped_by_set(prep, batch, lambda rows, key: rows.groupBy(*key, "k1", "k2").agg(*aggs),
                                one_in, carry=values, read=by_set, homes=homes)
        return groups.groupBy("sid").agg(*reduced)

    for batch, rows in _collected(prep, sorted(by_set, key=lambda s: (len(s), s)), sets_per_batch, statistics, one_in):
        for row in rows:
            row = row.asDict()
            lhs = batch[row["sid"]]
            for r in by_set[lhs]:
                out[(lhs, r)] = {"groups": row["groups"], "failing": row[f"fail{r}"],
                                 "metric": row.get(f"metric{r}"), "exact_fail": row.get(f"split{r}"),
                                 **{name.removesuffix(f"_of{r}"): n for name, n in row.items()
                                    if name.endswith(f"_of{r}")}}
    return out


# ----------------------------------------------------------------------- frequency plan

def frequency_plan(prep: Prepared, candidates: Sequence[Candidate], criterion: Criterion,
                   sets_per_batch: int = DEFAULT_SETS_PER_BATCH,
                   one_in: int = 1) -> dict[Candidate, dict]:
    """Per group, the row count of every distinct RHS value.

    1. Each row is emitted once per candidate with the key of its group and a
       128-bit code of its RHS value; rows are counted per value.
    2. Group by candidate and key: ``top = max(n)``, ``total = sum(n)``, the number
       of distinct values, and the criterion's group verdict.
    3. Group by candidate for the reduced statistics.

    With ``by`` columns the result is keyed by ``(candidate, by values)``.
    """
    by = prep.by_cols
    by_set = _rhs_by_set(candidates)
    checks = criterion.frequency_checks(F.col("top"), F.col("total"))
    out = {} if by else {c: {"groups": 0, "failing": 0, "sum_top": 0, "total": 0, "min_share": None,
                             "max_values": 0, "exact_fail": 0, **dict.fromkeys(checks, 0)}
                         for c in candidates}
    tested = [prep.rhs_col(i) for i in range(len(prep.names))]
    custom = criterion.custom_aggregate(F.col("n"), F.col("v1").isNull())
    group_aggs = [F.max("n").alias("top"), F.sum("n").alias("total"),
                  F.count(F.lit(1)).alias("values"), F.count("v1").alias("non_null_values")]
    if custom is not None:
        group_aggs.append(custom.alias("custom"))
    ok = criterion.frequency_pass(F.col("top"), F.col("total"), F.col("values"), F.col("non_null_values"),
                                  F.col("custom") if custom is not None else None)

    def per_group(rows: DataFrame, key: list[str]) -> DataFrame:
        group = [*key, "r", *by, "k1", "k2"]
        rows = rows.select(*key, *by, "k1", "k2", "_v", "_w", F.explode("rhs").alias("r"))
        return (rows.select(*group, F.get("_v", F.col("r")).alias("v1"), F.get("_w", F.col("r")).alias("v2"))
                .groupBy(*group, "v1", "v2").agg(F.count(F.lit(1)).alias("n"))
                .groupBy(*group).agg(*group_aggs))

    def statistics(batch: list, homes: dict) -> DataFrame:
        groups = grouped_by_set(prep, batch, per_group, one_in, by_set,
                                [value_codes(tested, 1).alias("_v"), value_codes(tested, 2).alias("_w")], homes=homes)
        return groups.groupBy("sid", "r", *by).agg(
            F.count(F.lit(1)).alias("groups"),
            F.count_if(~ok).alias("failing"),
            F.sum("top").alias("sum_top"),
            F.sum("total").alias("total"),
            F.min(F.col("top") / F.col("total")).alias("min_share"),
            F.max("values").alias("max_values"),
            F.count_if(F.col("values") > 1).alias("exact_fail"),
            *[F.count_if(~check).alias(name) for name, check in checks.items()])

    for batch, rows in _collected(prep, sorted(by_set, key=lambda s: (len(s), s)), sets_per_batch, statistics, one_in,
                                  by_set):
        for row in rows:
            found = row.asDict()
            cand = (batch[found.pop("sid")], row["r"])
            if prep.overridden(row["r"]):
                found["exact_fail"] = None
            out[(cand, tuple(row[c] for c in by)) if by else cand] = found
    return out
