"""Jobs that check single candidates, type text exports and reason over declared rules, against plain Python."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from fdscope import  validate
from fdscope.jobs import catalog, cleaning, discovery, evidence
from fdscope.jobs.discovery import MEASUREMENTS
from fdscope.operators.groups import candidate_pairs

NAN = "NaN"  # stands for NaN, so that it equals itself


def cell(value):
    return NAN if isinstance(value, float) and math.isnan(value) else value


@cache
def table(folder, name):
    return [{c: v if isinstance(v, list) else cell(v) for c, v in r.items()}
            for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist()]


@cache
def groups(folder, lhs, rhs):
    """Counts of the right-hand values of every group."""
    found = defaultdict(Counter)
    for r in table(folder, "readings"):
        found[tuple(r[c] for c in lhs)][r[rhs]] += 1
    return found.values()


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return sorted(repr(tuple(cell(v) for v in r)) for r in df.collect())


PAIRS = list(permutations(MEASUREMENTS, 2))


def test_exact_and_soft_checks(spark, folder):
    broken = {(x, a): sum(len(g) > 1 for g in groups(folder, (x,), a)) for x, a in PAIRS}
    assert rows(evidence.fd_check(spark, folder)) == sorted(repr((*p, n, n == 0)) for p, n in broken.items())
    most = {(x, a): max(map(len, groups(folder, (x,), a))) for x, a in PAIRS}
    assert rows(evidence.fd_max_fanout(spark, folder)) == sorted(repr((*p, n)) for p, n in most.items())
    assert rows(evidence.approx_max_fanout(spark, folder)) == sorted(repr((*p, float(n))) for p, n in most.items())
    soft = [(x, a, len(g), sum(max(c.values()) * 10 >= c.total() * 8 for c in g))
            for x, a in PAIRS for g in [groups(folder, (x,), a)]]
    assert rows(evidence.soft_fd_check(spark, folder)) == sorted(repr((*s, s[2] == s[3])) for s in soft)


def spread_fails(values, exact):
    """Whether a group's numbers lie further apart than a tenth."""
    values = {v for v in values if v is not None}
    if len(values) <= 1:
        return False
    if NAN in values:
        return True
    if not exact:
        return not float(max(values)) - float(min(values)) < 0.1
    low, high = (Decimal(repr(v)).quantize(Decimal("1e-9"), ROUND_HALF_UP) for v in (min(values), max(values)))
    return high - low > Decimal("0.1")


def test_delta_checks(spark, folder):
    numeric = [(x, a) for x, a in PAIRS if a != "timestamp"]
    for job, exact in ((evidence.delta_fd_check_numeric, True), (evidence.delta_fd_check_strict, False)):
        failing = {(x, a): sum(spread_fails(g, exact) for g in groups(folder, (x,), a)) for x, a in numeric}
        assert rows(job(spark, folder)) == sorted(repr((*p, n, n == 0)) for p, n in failing.items())
    widest = {}
    for x in MEASUREMENTS:
        if x != "timestamp":
            times = [[t for t in g if t is not None] for g in groups(folder, (x,), "timestamp")]
            widest[x] = max((max(t) - min(t)).total_seconds() for t in times if t)
    assert rows(evidence.delta_fd_check_time(spark, folder)) == sorted(
        repr((x, "timestamp", round(s * 1e6), s < 6)) for x, s in widest.items())


def test_value_sets_and_stacked_pairs(spark, folder, data_dir):
    sets = defaultdict(set)
    for r in table(folder, "readings"):
        sets[r["location"]].add(r["lat"])
    order = {loc: sorted(v, key=lambda x: (x is not None, x == NAN, 0 if x in (None, NAN) else x)) for loc, v in sets.items()}
    found = {r.location: [cell(v) for v in r.lat_values] for r in evidence.rhs_value_sets(spark, folder).collect()}
    assert found == order
    small = f"{data_dir}/sf0.001"
    text = [{c: None if r[c] is None else str(r[c]) for c in MEASUREMENTS} for r in table(small, "readings")]
    pairs = Counter((x, a, r[x], r[a]) for r in text for x, a in PAIRS)
    assert Counter(map(tuple, evidence.candidate_pairs(spark, small).collect())) == pairs


TIME = re.compile(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?Z?", re.A)
NUMBER = re.compile(r"[+-]?\d+(\.\d+)?", re.A)


def as_time(text, form=TIME):
    try:
        return datetime.fromisoformat(text.removesuffix("Z")) if form.fullmatch(text) else None
    except ValueError:
        return None


def test_text_exports_are_typed(spark, folder):
    texts = [{c: (v or "").strip(" ") for c, v in r.items()} for r in table(folder, "readings_text")]

    def typed(column, t):
        if column == "timestamp":
            return as_time(t)
        if column in ("_c0", "sensor_id", "location"):
            return int(t) if re.fullmatch(r"[+-]?\d+", t, re.A) and -2**63 <= int(t) < 2**63 else None
        if re.fullmatch(r"[+-]?(nan|inf|infinity)", t, re.I):
            return cell(float(t))
        return float(t) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", t, re.A | re.I) else None
    assert rows(cleaning.cast_columns(spark, folder)) == sorted(
        repr(tuple(typed(c, r[c]) for c in cleaning.READING_TYPES)) for r in texts)

    kinds = []
    for c in texts[0]:
        checked = [r[c] for r in texts if r[c]]
        times, numbers = (sum(bool(p.fullmatch(t)) for t in checked) for p in (TIME, NUMBER))
        kind = "time" if times * 100 >= 95 * len(checked) else "numeric" if numbers * 100 >= 95 * len(checked) else "other"
        kinds.append(repr((c, kind, len(checked), times, numbers)))
    assert rows(cleaning.column_kinds(spark, folder)) == sorted(kinds)

    strict = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", re.A)

    def parsed(column, t):
        if column == "timestamp":
            return as_time(t, strict)
        if not NUMBER.fullmatch(t) or len(t) >= 25:
            return None
        return Decimal(t).quantize(Decimal("1e-9"), ROUND_HALF_UP) + 0  # without the sign of a negative zero
    assert rows(cleaning.parse_typed_columns(spark, folder)) == sorted(
        repr(tuple(parsed(c, r[c]) for c in r)) for r in texts)


def declared(folder):
    """Well-formed declared rules: id, table, left-hand names, right-hand name, kind."""
    found = []
    columns = {t: set(pq.read_schema(f"{folder}/{t}.parquet").names) for t in ("readings", "station_hours")}
    for r in table(folder, "dep_rules"):
        target, kind, rhs = ((r[c] or "").strip(" ").lower() for c in ("target", "kind", "rhs"))
        lhs = tuple(sorted({(x or "").strip(" ").lower() for x in r["lhs"] or ()}))
        if (kind in ("exact", "soft", "delta") and 1 <= len(lhs) <= 3 and target in columns
                and {*lhs, rhs} <= columns[target] and rhs not in lhs):
            found.append((r["rule_id"], target, lhs, rhs, kind))
    return found


def test_report_lists_every_dependency(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    found = discovery.minimal_exact_fds(spark, small).collect()
    assert rows(catalog.fd_report(spark, small)) == sorted(repr((f"{r.lhs} -> {r.rhs}",)) for r in found)


def test_pairs_turn_each_cell_into_text_once(spark):
    rows = spark.range(3).selectExpr("id AS a", "id * 0.5D AS b", "id + 1 AS c")
    pairs = candidate_pairs(rows, [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), (("a", "b"), "c")])
    assert ("a,b", "c", "2,1.0", "3") in set(map(tuple, pairs.collect()))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" as string)") == 3
