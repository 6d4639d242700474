"""Level-wise dependency discovery and batched candidate validation.

``discover`` walks the candidate lattice by left-hand size.  Each level tests its
candidates with the evidence plans of :mod:`fdscope.plans.evidence` over the
persisted projection of the input: first on a fixed share of the groups, where
most wrong candidates fail, then the rest on all rows.  Between levels the
driver drops every candidate whose left-hand side contains a set already known
to determine the same column.  Only verdicts -- one row per candidate -- ever
reach the driver.
"""

from __future__ import annotations

import json
from itertools import combinations
from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import evidence
from .criteria import Criterion, Exact, Several
from .evidence import Candidate, Prepared, prepare

DEPENDENCY_SCHEMA = T.StructType([
    T.StructField("lhs", T.StringType(), False),
    T.StructField("rhs", T.StringType(), False),
    T.StructField("lhs_size", T.IntegerType(), False),
    T.StructField("kind", T.StringType(), False),
])


def lhs_text(names: Iterable[str]) -> str:
    """Left-hand side as written in results: names sorted ascending, comma-joined."""
    return ",".join(sorted(names))


def check_parameters(df: DataFrame, columns: Sequence[str] | None, criterion: Criterion,
                     min_lhs: int = 1, max_lhs: int = 3) -> list[str]:
    """Reject bad search parameters before any data is read."""
    columns = list(df.columns if columns is None else columns)
    if max_lhs < 1 or min_lhs < 1 or min_lhs > max_lhs:
        raise ValueError(f"need 1 <= min_lhs <= max_lhs, got {min_lhs}, {max_lhs}")
    fields = {f.name: f.dataType for f in df.schema.fields}
    unknown = [c for c in columns if c not in fields]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    if len(set(columns)) != len(columns):
        raise ValueError(f"repeated columns: {columns}")
    for c in columns:
        if isinstance(fields[c], (T.MapType, T.VariantType)):
            raise ValueError(f"column {c!r} of type {fields[c].simpleString()} is not supported")
    criterion.validate()
    return columns


def _level_candidates(n: int, size: int, allowed_rhs: Sequence[int],
                      held: Mapping[int, list[frozenset]],
                      splits_like: Mapping[int, list[frozenset]] | None = None) -> list[Candidate]:
    """Candidates of one level, minus those a known result settles.

    ``held[A]`` lists left-hand sides known to determine ``A``: any ``X``
    containing one is not minimal for ``A``.  ``splits_like[B]`` lists sets
    known to determine ``B`` exactly with NULL as a value; when ``X`` holds
    ``B`` and such a set inside ``X - {B}``, then ``X`` and ``X - {B}`` group
    the rows identically, every ``X -> A`` shares the verdict of
    ``X - {B} -> A`` (tested, or settled, one level down) and ``X`` is skipped.
    """
    out = []
    for lhs in combinations(range(n), size):
        lset = frozenset(lhs)
        if splits_like and any(any(f <= lset - {b} for f in splits_like.get(b, ()))
                               for b in lhs):
            continue
        for rhs in allowed_rhs:
            if rhs in lset:
                continue
            if any(h <= lset for h in held.get(rhs, ())):
                continue
            out.append((lhs, rhs))
    return out


#: one in this many groups is tested before the rest; the share is the same for every table size
REFUTING_SHARES = (16,)


def evaluate_candidates(prep: Prepared, candidates: Sequence[Candidate], criterion: Criterion,
                        plan: str | None = None,
                        sets_per_batch: int = evidence.DEFAULT_SETS_PER_BATCH,
                        with_metric: bool = False, one_in: int = 1) -> dict[Candidate, dict]:
    """Statistics and a ``holds`` verdict for every candidate.

    The criterion names the evidence plan, unless ``plan`` forces one.  With
    ``one_in`` only that share of the groups is read.
    """
    plan = plan or criterion.plan
    candidates = list(dict.fromkeys(candidates))
    if plan == "extremes":
        out = evidence.extremes_plan(prep, candidates, criterion, sets_per_batch, with_metric, one_in)
    elif plan == "frequency":
        out = evidence.frequency_plan(prep, candidates, criterion, sets_per_batch, one_in)
    else:
        raise ValueError(f"unknown plan {plan!r}")
    for stats in out.values():
        stats["holds"] = criterion.holds(stats)
    return out


def _holding(prep: Prepared, candidates: Sequence[Candidate], criterion: Criterion,
             sets_per_batch: int) -> dict[Candidate, dict]:
    """Statistics of the candidates that hold on all rows.

    Where one failing group refutes a candidate, shares of complete groups are
    tested first; only candidates that pass there read the whole table.
    """
    left = list(candidates)
    for share in (*(REFUTING_SHARES if criterion.one_group_refutes else ()), 1):
        if not left:
            return {}
        stats = evaluate_candidates(prep, left, criterion, sets_per_batch=sets_per_batch, one_in=share)
        left = [c for c in left if stats[c]["holds"]]
    return {c: stats[c] for c in left}


def _stand_in(candidate: Candidate, facts: Mapping[int, list[frozenset]]) -> Candidate:
    """The candidate to test in place of this one.

    Columns that determine each other exactly group the rows alike, so a
    left-hand side is tested with the first column of each such class.
    """
    lhs, rhs = candidate

    def first(i: int) -> int:
        return min([i, *(j for f in facts.get(i, ()) if len(f) == 1 for j in f
                         if frozenset((i,)) in facts.get(j, ()))])
    other = tuple(sorted({first(i) for i in lhs}))
    return candidate if rhs in other else (other, rhs)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def discover(df: DataFrame, criterion: Criterion | None = None, columns: Sequence[str] | None = None,
             min_lhs: int = 1, max_lhs: int = 3, minimal: bool = True,
             known: Iterable[tuple[Iterable[str], str]] | None = None,
             rhs_columns: Sequence[str] | None = None, state_dir: str | None = None,
             sets_per_batch: int = evidence.DEFAULT_SETS_PER_BATCH,
             persist: bool = True, rhs_values: dict | None = None) -> DataFrame:
    """Find the dependencies ``X -> A`` of ``df`` that satisfy ``criterion``.

    ``X`` has ``min_lhs`` to ``max_lhs`` of ``columns`` and ``A`` is one column
    outside ``X`` (restricted to ``rhs_columns`` when given, and to the types
    the criterion accepts).  With ``minimal`` only dependencies with no holding
    proper subset are tested and returned; otherwise every holding candidate is
    returned.  ``known`` dependencies are trusted without testing: candidates
    whose ``X`` contains a known left-hand side for the same ``A`` are skipped.
    ``rhs_values`` maps a column to the expression tested when it is the
    right-hand side (parsed text, for instance); grouping uses the column itself.

    With ``state_dir`` each finished level is written there; a rerun reads the
    finished levels back and resumes at the first unfinished one.  A folder that
    holds the levels of a search with other parameters is refused.

    Returns a DataFrame ``lhs, rhs, lhs_size, kind`` (see ``DEPENDENCY_SCHEMA``).
    """
    criterion = criterion or Exact()
    columns = check_parameters(df, columns, criterion, min_lhs, max_lhs)
    spark = df.sparkSession
    index = {c: i for i, c in enumerate(columns)}
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    if rhs_values:
        typed = df.select([e.alias(c) for c, e in rhs_values.items()]).schema
        dtypes.update({f.name: f.dataType for f in typed.fields})
    rhs_pool = columns if rhs_columns is None else list(rhs_columns)
    allowed = [index[c] for c in rhs_pool if c in index and criterion.rhs_allowed(dtypes[c])]

    held: dict[int, list[frozenset]] = {}
    for lhs, rhs in known or ():
        lset = frozenset(index[c] for c in lhs if c in index)
        if rhs in index and len(lset) == len(set(lhs)):
            held.setdefault(index[rhs], []).append(lset)

    found: list[tuple[tuple[int, ...], int]] = []
    partition_facts: dict[int, list[frozenset]] = {}
    prep: Prepared | None = None
    if state_dir:
        _claim_state(spark, state_dir, {
            "criterion": criterion.signature(), "columns": columns, "min_lhs": min_lhs,
            "minimal": minimal, "rhs": [columns[i] for i in allowed],
            "parsed": {c: str(e) for c, e in (rhs_values or {}).items()},
            "known": sorted([a, sorted(x)] for a, sets in held.items() for x in sets)})
    levels = [(k,) for k in range(min_lhs, max_lhs + 1)] if minimal else [range(min_lhs, max_lhs + 1)]
    try:
        for sizes in levels:
            level_dir = f"{state_dir}/level={sizes[-1]}" if state_dir else None
            if level_dir and path_exists(spark, f"{level_dir}/_SUCCESS"):
                level_found = [(tuple(index[c] for c in r["lhs_columns"]), index[r["rhs"]])
                               for r in spark.read.parquet(level_dir).collect()]
            else:
                cands = [c for k in sizes for c in
                         _level_candidates(len(columns), k, allowed, held, partition_facts)]
                level_found = []
                if cands:
                    prep = prep or prepare(df, columns, persist=persist, rhs_values=rhs_values)
                    tested = {c: _stand_in(c, partition_facts) for c in cands}
                    holding = _holding(prep, list(dict.fromkeys(tested.values())), criterion,
                                       sets_per_batch)
                    level_found = [c for c in cands if tested[c] in holding]
                    if minimal:
                        for lhs, rhs in level_found:
                            if holding[tested[(lhs, rhs)]].get("exact_fail") == 0:
                                partition_facts.setdefault(rhs, []).append(frozenset(lhs))
                if level_dir:
                    rows = [([columns[i] for i in lhs], columns[rhs]) for lhs, rhs in level_found]
                    spark.createDataFrame(rows, "lhs_columns array<string>, rhs string") \
                        .coalesce(1).write.mode("overwrite").parquet(level_dir)
            if minimal:
                for lhs, rhs in level_found:
                    held.setdefault(rhs, []).append(frozenset(lhs))
            found.extend(level_found)
    finally:
        if prep is not None:
            prep.unpersist()
    return _rows_frame(spark, columns, found, criterion.kind)


def _claim_state(spark: SparkSession, state_dir: str, search: dict) -> None:
    """Record what is searched beside the levels, or check it against what is recorded."""
    text, path = json.dumps(search, sort_keys=True), f"{state_dir}/search"
    if path_exists(spark, f"{path}/_SUCCESS"):
        if spark.read.text(path).first()[0] != text:
            raise ValueError(f"{state_dir} holds the levels of another search")
    else:
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _rows_frame(spark: SparkSession, columns: Sequence[str], found, kind: str) -> DataFrame:
    rows = [(lhs_text(columns[i] for i in lhs), columns[rhs], len(lhs), kind)
            for lhs, rhs in found]
    return spark.createDataFrame(rows, DEPENDENCY_SCHEMA)


def validate(df: DataFrame, candidates: Iterable[tuple[Iterable[str], str]],
             criterion: Criterion | None = None, plan: str | None = None,
             with_metric: bool = False, persist: bool = True,
             sets_per_batch: int = evidence.DEFAULT_SETS_PER_BATCH) -> DataFrame:
    """Test a caller's batch of candidates ``(lhs names, rhs name)`` in one pass.

    Returns one row per distinct candidate with ``lhs`` (sorted, comma-joined),
    ``rhs``, ``lhs_size``, ``holds`` and the plan's statistics: ``groups``,
    ``failing`` (groups failing the test), ``sum_top`` and ``total`` (frequency
    plan), ``min_share``, ``max_values`` and ``metric`` (extremes plan).
    """
    criterion = criterion or Exact()
    criterion.validate()
    cand_names = []
    for lhs, rhs in candidates:
        lhs = tuple(dict.fromkeys(lhs))
        if rhs in lhs:
            raise ValueError(f"right-hand column {rhs!r} lies inside its left-hand side")
        cand_names.append((lhs, rhs))
    columns = sorted({c for lhs, rhs in cand_names for c in (*lhs, rhs)})
    spark = df.sparkSession
    if not cand_names:
        return spark.createDataFrame([], _STATS_SCHEMA)
    prep = prepare(df, columns, persist=persist)
    index = {c: i for i, c in enumerate(columns)}
    cands = list(dict.fromkeys((tuple(sorted(index[c] for c in lhs)), index[rhs])
                               for lhs, rhs in cand_names))
    try:
        verdicts = evaluate_candidates(prep, cands, criterion, plan=plan,
                                       sets_per_batch=sets_per_batch, with_metric=with_metric)
    finally:
        prep.unpersist()
    rows = []
    for lhs, rhs in cands:
        s = verdicts[(lhs, rhs)]
        metric = s.get("metric")
        rows.append((lhs_text(columns[i] for i in lhs), columns[rhs], len(lhs), bool(s["holds"]),
                     s.get("groups"), s.get("failing"), s.get("sum_top"), s.get("total"),
                     s.get("min_share"), s.get("max_values"),
                     None if metric is None else str(metric)))
    return spark.createDataFrame(rows, _STATS_SCHEMA)


def validate_batches(df: DataFrame, batches, persist: bool = True) -> list[dict]:
    """Test several candidate batches, each with its own criterion, in a pass for each evidence plan.

    ``batches`` is a list of ``(candidates, criterion)``.  Criteria that read the same
    evidence, such as soft tests of several shares, are tested together, so the number
    of passes doesn't grow with the criteria.  They must judge groups, not the whole
    table.  Returns, per batch, a dict from ``(lhs text, rhs)`` to ``holds``.
    """
    columns = sorted({c for cands, _ in batches for lhs, rhs in cands for c in (*lhs, rhs)})
    if not columns:
        return [{} for _ in batches]
    index = {c: i for i, c in enumerate(columns)}
    by_plan: dict[str, list[int]] = {}
    for n, (_, criterion) in enumerate(batches):
        criterion.validate()
        by_plan.setdefault(criterion.plan, []).append(n)
    asked = [list(dict.fromkeys((tuple(sorted(index[c] for c in dict.fromkeys(lhs))), index[rhs])
                                for lhs, rhs in cands)) for cands, _ in batches]
    standing = {(n, c) for n, cands in enumerate(asked) for c in cands}
    prep = prepare(df, columns, persist=persist)
    try:
        for members in by_plan.values():
            together = Several([batches[n][1] for n in members])
            for share in (*REFUTING_SHARES, 1):  # a failing group in a share settles a candidate
                left = sorted({c for n, c in standing if n in members})
                if left:
                    stats = evaluate_candidates(prep, left, together, one_in=share)
                    standing -= {(n, c) for place, n in enumerate(members) for c in left
                                 if stats[c].get(f"fail_{place}")}
    finally:
        prep.unpersist()
    return [{(lhs_text(columns[i] for i in lhs), columns[rhs]): (n, (lhs, rhs)) in standing
             for lhs, rhs in cands} for n, cands in enumerate(asked)]


_STATS_SCHEMA = T.StructType([
    T.StructField("lhs", T.StringType(), False),
    T.StructField("rhs", T.StringType(), False),
    T.StructField("lhs_size", T.IntegerType(), False),
    T.StructField("holds", T.BooleanType(), False),
    T.StructField("groups", T.LongType(), True),
    T.StructField("failing", T.LongType(), True),
    T.StructField("sum_top", T.LongType(), True),
    T.StructField("total", T.LongType(), True),
    T.StructField("min_share", T.DoubleType(), True),
    T.StructField("max_values", T.LongType(), True),
    T.StructField("metric", T.StringType(), True),
])


def all_candidates(columns: Sequence[str], min_lhs: int = 1, max_lhs: int = 3,
                   rhs_filter=None) -> list[tuple[tuple[str, ...], str]]:
    """Every ``(X, A)`` with ``X`` of ``min_lhs..max_lhs`` columns and ``A`` outside ``X``."""
    out = []
    for k in range(min_lhs, max_lhs + 1):
        for lhs in combinations(columns, k):
            for rhs in columns:
                if rhs not in lhs and (rhs_filter is None or rhs_filter(rhs)):
                    out.append((lhs, rhs))
    return out
