"""Column sets of a large table are grouped where a row's home value sends it."""

from __future__ import annotations

import time
from itertools import combinations

import pytest

from fdscope.plans import evidence
from fdscope.plans.criteria import Exact, Soft


@pytest.fixture()
def table(spark):
    # "a" has one very common value and NULLs, "d" few values, "e" follows from "b"
    rows = [(1 if i % 3 else i if i % 2 else None, i % 251, float(i % 97), i % 2, i % 251 % 7) for i in range(2000)]
    return spark.createDataFrame(rows, "a int, b int, c double, d int, e int").repartition(4)


def _all_statistics(table, by=()):
    prep = evidence.prepare(table, ["a", "b", "c", "e"] if by else None, by=by)
    n = len(prep.names)
    sets = [s for k in (1, 2, 3) for s in combinations(range(n), k)]
    asked = [(s, r) for s in sets for r in range(n) if r not in s]
    try:
        found = [evidence.group_counts(prep, sets), evidence.frequency_plan(prep, asked, Soft(0.8))]
        return found if by else [*found, evidence.extremes_plan(prep, asked, Exact())]
    finally:
        prep.unpersist()


@pytest.mark.parametrize("by", [(), ("d",)])
def test_homes_change_no_statistic(table, monkeypatch, by):
    expected = _all_statistics(table, by)
    monkeypatch.setattr(evidence, "COMMON_ROWS", 300)
    monkeypatch.setattr(evidence, "FEW_GROUPS", 10)
    monkeypatch.setattr(evidence, "GROUPS_PER_TASK", 2000)
    assert _all_statistics(table, by) == expected


def test_sets_that_share_a_home_are_grouped_after_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(evidence, "COMMON_ROWS", 300)
    monkeypatch.setattr(evidence, "FEW_GROUPS", 10)
    rows = spark.range(0, 1000, 1, 4).selectExpr("id", "id % 20 AS b", "id % 30 AS c", "id % 40 AS d")
    prep = evidence.prepare(rows, persist=False)
    groups = evidence.grouped_by_set(prep, [(0, 1), (0, 2), (0, 3), (0, 1, 2), (0, 1, 3)],
                                     lambda rows, key: rows.select(*key, "k1", "k2").distinct())
    shuffle = groups.groupBy("sid").count()
    assert {r["sid"]: r["count"] for r in shuffle.collect()} == dict.fromkeys(range(5), 1000)
    plan = groups._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len([line for line in exchanges if "home" in line]) == 1
    assert not [line for line in exchanges if "k1" in line]


def test_a_column_with_few_values_per_task_takes_no_rows_to_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(evidence, "COMMON_ROWS", 3000)
    monkeypatch.setattr(evidence, "FEW_GROUPS", 10)
    rows = spark.range(0, 8000, 1, 4).selectExpr("id % 150 AS sensor", "id % 100 AS site", "id AS reading")
    prep = evidence.prepare(rows, persist=False)

    def exchanges(sets):
        groups = evidence.grouped_by_set(prep, sets, lambda rows, key: rows.select(*key, "k1", "k2").distinct())
        assert groups.count() == sum({0: 150, 1: 100, 2: 8000}[i] for i, in sets)
        plan = groups._jdf.queryExecution().executedPlan().toString()
        return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in exchanges([(0,), (1,)]) if "home" in line]
    assert [line for line in exchanges([(0,), (2,)]) if "home" in line]


def test_homes_of_many_rows_get_jobs_of_their_own(table, monkeypatch):
    expected = _all_statistics(table)
    monkeypatch.setattr(evidence, "COMMON_ROWS", 300)
    monkeypatch.setattr(evidence, "FEW_GROUPS", 10)
    monkeypatch.setattr(evidence, "ROWS_PER_JOB", 2000)
    grouped, jobs = evidence.grouped_by_set, []

    def seen(prep, sets, *args, homes, **kwargs):
        jobs.append({homes.get(s) for s in sets})
        return grouped(prep, sets, *args, homes=homes, **kwargs)
    monkeypatch.setattr(evidence, "grouped_by_set", seen)
    assert _all_statistics(table) == expected
    assert {len(homes) for homes in jobs} == {1} and len(jobs) > 3


def test_shuffle_files_go_with_the_job_that_wrote_them(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    prep = evidence.prepare(spark.range(0, 1000, 1, 4).selectExpr("id", "id % 20 AS b"), persist=False)
    assert prep.layout.rows == 1000

    def files():
        return {name for name in disk.getAllFiles().mkString("\n").splitlines() if "shuffle_" in name}
    before = files()
    assert evidence.group_counts(prep, [(0,), (1,)]) == {(0,): 1000, (1,): 20}
    end = time.time() + 20
    while files() - before and time.time() < end:
        time.sleep(0.1)
    assert not files() - before
