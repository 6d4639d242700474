"""Small hand-built tables with the awkward cases: NULL, NaN, boundaries, odd names."""

import datetime as dt

import pytest

from fdscope import Custom, Delta, Exact, Soft, discover, validate
from pyspark.sql import functions as F

from .brute import minimal


def holds(df, lhs, rhs, criterion):
    row = validate(df, [(lhs, rhs)], criterion).collect()[0]
    return row.holds


def test_null_rhs_value_or_ignored(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (2, None)], "k int, v int")
    assert not holds(df, ["k"], "v", Exact())
    assert holds(df, ["k"], "v", Exact(nulls="ignore"))


def test_null_lhs_is_one_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "k int, v int")
    assert not holds(df, ["k"], "v", Exact())


def test_soft_boundary_is_exact(spark):
    df = spark.createDataFrame([(1, "a")] * 4 + [(1, "b")], "k int, v string")
    assert holds(df, ["k"], "v", Soft(0.8))
    assert not holds(df, ["k"], "v", Soft(0.81))


def test_soft_is_not_monotone(spark):
    df = spark.createDataFrame([(1, 1, "a")] * 3 + [(1, 2, "a"), (1, 2, "b")],
                               "x int, y int, v string")
    assert holds(df, ["x"], "v", Soft(0.8))
    assert not holds(df, ["x", "y"], "v", Soft(0.8))


def test_delta_boundary_decimal_and_float(spark):
    df = spark.createDataFrame([(1, 2.1), (1, 2.2)], "k int, v double")
    assert holds(df, ["k"], "v", Delta(0.1))
    assert not holds(df, ["k"], "v", Delta(0.1, arithmetic="float"))


def test_delta_nan_and_all_null(spark):
    mixed = spark.createDataFrame([(1, 1.0), (1, float("nan"))], "k int, v double")
    assert not holds(mixed, ["k"], "v", Delta(0.1))
    only_nan = spark.createDataFrame([(1, float("nan")), (1, float("nan"))], "k int, v double")
    assert holds(only_nan, ["k"], "v", Delta(0.1))
    all_null = spark.createDataFrame([(1, None), (1, None)], "k int, v double")
    assert holds(all_null, ["k"], "v", Delta(0.1))


def test_time_boundary(spark):
    t0 = dt.datetime(2021, 1, 1, 0, 0, 0)
    five = spark.createDataFrame([(1, t0), (1, t0 + dt.timedelta(seconds=5))], "k int, t timestamp_ntz")
    six = spark.createDataFrame([(1, t0), (1, t0 + dt.timedelta(seconds=6))], "k int, t timestamp_ntz")
    assert holds(five, ["k"], "t", Delta(0.1))
    assert not holds(six, ["k"], "t", Delta(0.1))


def test_no_key_collision_between_columns(spark):
    df = spark.createDataFrame([("ab", "c", 1), ("a", "bc", 2)], "a string, b string, v int")
    assert holds(df, ["a", "b"], "v", Exact())


def test_empty_table_every_candidate_holds(spark):
    df = spark.createDataFrame([], "a int, b int")
    got = {(r.lhs, r.rhs) for r in discover(df, Exact()).collect()}
    assert got == {("a", "b"), ("b", "a")}
    assert {(r.lhs, r.rhs) for r in discover(df, Soft(0.8)).collect()} == got


def test_one_column_gives_empty_result(spark):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    out = discover(df, Exact())
    assert out.count() == 0 and out.columns == ["lhs", "rhs", "lhs_size", "kind"]


def test_odd_names_match_plain_names(spark):
    rows = [(1, "x", 1), (1, "x", 1), (2, "y", 1), (3, "y", 2)]
    plain = spark.createDataFrame(rows, "a int, b string, c int")
    odd = plain.toDF("a.b", "x y", "gid")
    rename = {"a": "a.b", "b": "x y", "c": "gid"}
    want = {(",".join(sorted(rename[n] for n in r.lhs.split(","))), rename[r.rhs])
            for r in discover(plain, Exact()).collect()}
    assert {(r.lhs, r.rhs) for r in discover(odd, Exact()).collect()} == want


def test_text_values_with_equal_hash_inputs(spark):
    # made-up text values: equal strings in other case and spacing are different values
    df = spark.createDataFrame([("k1", "Varnholm"), ("k1", " Varnholm"), ("k2", "x")],
                               "k string, city string")
    assert not holds(df, ["k"], "city", Exact())
    assert holds(df, ["k"], "city", Exact(nulls="ignore")) is False


def test_custom_test_at_most_two_values(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, None), (2, 1)], "k int, v int")
    two = Custom("custom", lambda n, isnull: F.count(F.lit(1)) <= 2)
    three = Custom("custom", lambda n, isnull: F.count(F.lit(1)) <= 3)
    assert not holds(df, ["k"], "v", two)
    assert holds(df, ["k"], "v", three)


def test_bad_parameters_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        discover(df, Soft(1.5))
    with pytest.raises(ValueError):
        discover(df, Delta(-1))
    with pytest.raises(ValueError):
        discover(df, Exact(), ["a", "a"])
    with pytest.raises(ValueError):
        discover(df, Exact(), ["a", "zz"])
    with pytest.raises(ValueError):
        discover(df, Exact(), max_lhs=0)
    with pytest.raises(ValueError):
        validate(df, [(["a"], "a")])


def test_order_and_partitioning_change_nothing(spark):
    rows = [(i % 5, i % 3, (i % 5) * 2, i % 7) for i in range(60)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    base = {(r.lhs, r.rhs) for r in discover(df, Exact()).collect()}
    shuffled = df.orderBy(F.rand(7)).repartition(5)
    assert {(r.lhs, r.rhs) for r in discover(shuffled, Exact(), sets_per_batch=3).collect()} == base


def test_batches_over_one_projection_match_single_validation(spark):
    from fdscope.plans.discovery import validate_batches
    rows = [(i % 4, i % 3, (i % 4) * 10 + (i % 2) * 0.05, f"s{i % 4}") for i in range(40)]
    df = spark.createDataFrame(rows, "a int, b int, v double, t string")
    exact = [(("a",), "t"), (("b",), "t"), (("a", "b"), "v")]
    delta = [(("a",), "v"), (("b",), "v")]
    got = validate_batches(df, [(exact, Exact()), (delta, Delta(0.1))])
    for cands, crit, res in ((exact, Exact(), got[0]), (delta, Delta(0.1), got[1])):
        single = {(r.lhs, r.rhs): r.holds for r in validate(df, cands, crit).collect()}
        assert res == single


def test_custom_test_of_the_values_matches_delta(spark):
    rows = [(i % 4, i % 3, (i % 4) * 10 + (i % 2) * 0.5, i % 7) for i in range(40)] + [(9, 9, None, None)]
    df = spark.createDataFrame(rows, "a int, b int, v double, w int")
    in_range = Custom("range", values=lambda a: F.coalesce(F.max(a) - F.min(a) <= 0.5, F.lit(True)))
    wanted = {(r.lhs, r.rhs) for r in discover(df, Delta(0.5)).collect()}
    assert wanted and {(r.lhs, r.rhs) for r in discover(df, in_range).collect()} == wanted


def test_nested_values_keep_inner_nulls_apart(spark):
    df = spark.createDataFrame([([None, 1], 1), ([1, None], 2), ([1], 3)], "k array<int>, v int")
    assert holds(df, ["k"], "v", Exact()) and holds(df, ["v"], "k", Exact())


def test_null_and_value_swapped_between_columns_are_two_groups(spark):
    df = spark.createDataFrame([(None, 5, 1), (5, None, 2)], "a int, b int, v int")
    assert holds(df, ["a", "b"], "v", Exact())


def test_search_of_an_unordered_limit(spark):
    df = spark.range(1000).selectExpr("id % 10 as a", "id % 10 + 1 as b", "id % 7 as c").limit(500)
    assert {("a", "b"), ("b", "a")} <= {(r.lhs, r.rhs) for r in discover(df, Exact()).collect()}


def test_preparing_a_table_scans_it_once_without_joins(spark, data_dir):
    from fdscope.plans.evidence import prepare
    for table in ("readings", "station_hours"):
        prep = prepare(spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet"), persist=False)
        plan = prep.df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "Join" not in plan and "Aggregate" not in plan


def test_twin_columns_give_the_same_results_as_plain_validation(spark):
    # code and id name the same thing, so searches test only one of them
    rows = [(i % 6, f"s{i % 6}", i % 4, (i % 6) * (i % 4) % 5, i % 2) for i in range(48)]
    df = spark.createDataFrame(rows, "id int, code string, h int, v int, w int")
    from fdscope.plans.discovery import all_candidates
    every = {(r.lhs, r.rhs) for r in validate(df, all_candidates(df.columns), Exact()).collect() if r.holds}
    assert {(r.lhs, r.rhs) for r in discover(df, Exact()).collect()} == minimal(every)
    assert {(r.lhs, r.rhs) for r in discover(df, Exact(), minimal=False).collect()} == every
