"""Lookup tables, filled cells, search plans and sampled estimates against plain versions."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from fdscope import Custom, Exact, Soft, discover, validate
from fdscope.jobs.discovery import within_one_percent
from fdscope.operators import lookups, profile
from fdscope.operators.cleaning import failing_texts
from fdscope.operators.repair import fill_with_usual_values
from fdscope.plans import evidence
from fdscope.session import work_path

NAN = float("nan")


@pytest.fixture(scope="module")
def towns(spark):
    """Made-up rows: a code determines a town and a region, a town determines a region."""
    draw = random.Random(4)
    rows = [(c, None if c == 3 else f"town {c // 2}", "x" if c < 6 else None, draw.choice([1.5, NAN, None, 2.0]))
            for c in (draw.randrange(12) for _ in range(200))]
    rows += [(None, "nowhere", "y", 1.0)] * 2
    return spark.createDataFrame(rows, "`the code` int, town string, region string, value double")


def plain(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_lookup_tables_restore_every_row(spark, towns):
    determined = lookups.determined_columns(discover(towns, Exact(), max_lhs=1))
    assert determined["the code"] == ["region", "town"] and "value" not in determined
    folder = work_path(spark, "test_lookups", uuid.uuid4().hex)
    lookups.write_lookup_tables(towns, determined, folder)
    saved = {r.determinant: r for r in lookups.lookup_savings(towns, determined, folder).collect()}
    codes = towns.select("the code").distinct().count()
    assert (saved["the code"].entries, saved["the code"].cells_saved) == (codes, (202 - codes) * 2)
    for x, columns in determined.items():
        table = spark.read.parquet(lookups.lookup_path(folder, x))
        assert table.groupBy(x).count().where("count > 1").count() == 0
        back = lookups.restore_columns(towns.drop(*columns), table, x)
        assert plain(back.select(towns.columns)) == plain(towns)
    assert lookups.lookup_savings(towns, {}, folder).count() == 0


def test_missing_cells_take_the_usual_value(spark):
    rows = [(1, 5, 0.5)] * 8 + [(1, 6, NAN), (1, None, None)]  # 5 covers 8 of 9 rows
    rows += [(2, 7, 1.0), (2, 8, 1.0), (2, None, NAN)]         # no usual site, but a usual height
    rows += [(None, 9, None), (None, None, 3.0), (3, None, None)]
    df = spark.createDataFrame(rows, "sensor int, site bigint, height double")
    found = fill_with_usual_values(df, "sensor", ["site", "height"], 0.8)
    assert plain(found) == sorted(map(repr, [
        *[(1, 5, 0.5, "")] * 8, (1, 6, 0.5, "height"), (1, 5, 0.5, "site,height"),
        (2, 7, 1.0, ""), (2, 8, 1.0, ""), (2, None, 1.0, "height"),
        (None, 9, 3.0, "height"), (None, 9, 3.0, "site"), (3, None, None, "")]))
    assert fill_with_usual_values(df.limit(0), "sensor", ["site"], 0.8).count() == 0


def test_search_plan_orders_sets_by_groups(spark, towns):
    plan = profile.search_plan(towns, max_size=2).collect()
    assert len(plan) == 4 + 6
    for r in plan:
        exact = towns.select(*[f"`{c}`" for c in r.lhs.split(",")]).distinct().count()
        assert r.groups_estimate == pytest.approx(exact, rel=0.05) and r.candidates == 4 - r.level
    for level in (1, 2):
        rows = sorted((r for r in plan if r.level == level), key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (r.groups_estimate, r.lhs))
        assert {r.level_groups_estimate for r in rows} == {sum(r.groups_estimate for r in rows)}
    assert {r.groups_estimate for r in profile.search_plan(towns.limit(0), max_size=1).collect()} == {0.0}


def test_texts_that_do_not_parse_are_counted(spark):
    rows = [("2021-01-01 10:00:00", "1.5", "x"), ("2021-02-30T10:00:00", " 12abc", "7"), ("soon", " 12abc", "x"),
            (None, " ", ""), ("", "-3 ", "2021-01-01T00:00:00Z")]
    df = spark.createDataFrame(rows, "t string, n string, o string")
    found = failing_texts(df, {"t": "time", "n": "numeric", "o": "other"})
    assert plain(found) == sorted(map(repr, [
        ("t", "2021-02-30T10:00:00", 1), ("t", "soon", 1), ("n", " 12abc", 2), ("o", "x", 2)]))


def test_values_within_one_percent(spark):
    groups = {1: [100.0, 101.0, None], 2: [100.0, 101.2], 3: [NAN, NAN, None], 4: [NAN, 1.0], 5: [None], 6: [-100.0, -101.0]}
    for key, values in groups.items():
        df = spark.createDataFrame([(key, v) for v in values], "k int, v double")
        found = discover(df, Custom("near", values=within_one_percent), rhs_columns=["v"])
        assert found.count() == (key not in (2, 4)), key


def test_a_prepared_table_keeps_its_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, 1, 40).selectExpr("id % 7 as a", "id % 5 as b")
    assert evidence.prepare(many, persist=False).df.rdd.getNumPartitions() == 40
    assert "Exchange" not in evidence.prepare(many, persist=False).df._jdf.queryExecution().executedPlan().toString()
    assert evidence.prepare(many.coalesce(1), persist=False).df.rdd.getNumPartitions() == 2 * cores


def test_soft_dependencies_that_are_not_exact(spark):
    df = spark.createDataFrame([(1, 1)] * 9 + [(1, 2), (2, 3)], "a int, b int")
    found = validate(df, [(["a"], "b"), (["b"], "a")], Soft(0.8)).where("max_values > 1").collect()
    assert [(r.lhs, r.rhs, r.min_share) for r in found] == [("a", "b", 0.9)]
    assert validate(df.select(F.lit(1).alias("a"), "b").limit(0), [(["a"], "b")], Soft(0.8)).where("max_values > 1").count() == 0
