"""Catalog runs out of order, time spreads across a clock change, and empty tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from fdscope import Custom, Delta, Exact, Soft, discover, validate
from fdscope.jobs.catalog import monthly_exports_minimal_fds, upsert_catalog
from fdscope.session import work_path
from fdscope.sources.csv import read_csv_inferred, write_csv
from fdscope.sources.months import CLEAN_COLUMNS, load_month, load_months, write_months


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam"])
def test_time_spread_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # the clock went forward an hour at 02:00 that night in Amsterdam
        times = spark.sql("""select k, cast(t as timestamp_ntz) as t from values
            (1, '2021-03-28 02:00:01'), (1, '2021-03-28 03:00:03') as x(k, t)""")
        row = validate(times, [(["k"], "t")], Delta(0.1), with_metric=True).first()
        assert (row.holds, int(row.metric)) == (False, 3_602_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeating_an_old_run_changes_nothing(spark):
    folder = work_path(spark, "test_catalog", uuid.uuid4().hex)
    schema = "lhs string, rhs string, kind string"
    first = spark.createDataFrame([("a", "b", "exact")], schema)
    second = spark.createDataFrame([("a", "b", "exact"), ("a", "c", "exact")], schema)
    upsert_catalog(first, folder, 1, "t")
    newest = sorted(map(tuple, upsert_catalog(second, folder, 2, "t").collect()))
    assert sorted(map(tuple, upsert_catalog(first, folder, 1, "t").collect())) == newest
    assert sorted(map(tuple, upsert_catalog(second, folder, 2, "t").collect())) == newest


def test_a_run_that_finds_nothing_counts_as_the_newest(spark):
    folder = work_path(spark, "test_catalog", uuid.uuid4().hex)
    first = spark.createDataFrame([("a", "b", "exact")], "lhs string, rhs string, kind string")
    upsert_catalog(first, folder, 1, "t")
    upsert_catalog(first.limit(0), folder, 2, "t")
    assert [r.status for r in upsert_catalog(first, folder, 1, "t").collect()] == ["retired"]
    assert [r.status for r in upsert_catalog(first, folder, 3, "t").collect()] == ["active"]


def test_exported_times_keep_their_clock_in_any_zone(spark):
    path = work_path(spark, "test_exports", uuid.uuid4().hex)
    # this time doesn't exist in Amsterdam, where the clock went forward an hour that night
    times = spark.sql("select 1 as k, timestamp_ntz '2021-03-28 02:30:00' as t")
    write_csv(times, path)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    try:
        back = read_csv_inferred(spark, path)
        assert back.dtypes == [("k", "bigint"), ("t", "timestamp_ntz")]
        assert back.selectExpr("cast(t as string)").first()[0] == "2021-03-28 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.fixture
def exports(spark):
    """Path template of two made-up monthly exports; the second has whole temperatures only."""
    folder = work_path(spark, "test_exports", uuid.uuid4().hex)
    for month, temperature in (("2021-01", "id + 0.5"), ("2021-02", "id")):
        write_csv(spark.range(6).selectExpr(
            "id as _c0", "id % 3 as sensor_id", "if(id = 5, null, id % 3 + 10) as location", "50.0625D as lat",
            "double(id % 2) as lon", f"timestamp_ntz '{month}-01 00:00:00' as timestamp", "100.5D as pressure",
            f"{temperature} as temperature", "40.5D as humidity"), f"{folder}/{month}.csv")
    return folder + "/{month}.csv"


def test_monthly_exports_are_loaded_by_path_and_searched(spark, exports):
    one = load_month(spark, exports, "2021-02")
    assert one.columns == CLEAN_COLUMNS and one.count() == 5 and dict(one.dtypes)["temperature"] == "bigint"
    year = load_months(spark, exports, ["2021-01", "2021-02"])
    assert dict(year.dtypes)["temperature"] in ("double", "decimal(2,1)")
    assert {(r.month, r.lat) for r in year.collect()} == {("2021-01", "50.062"), ("2021-02", "50.062")}
    out = work_path(spark, "test_exports", uuid.uuid4().hex)
    for _ in range(2):  # a second run replaces the first one's table
        found = monthly_exports_minimal_fds(spark, exports, ["2021-01", "2021-02"], out)
        want = discover(year, Exact()).select("lhs", "rhs", "lhs_size")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    assert monthly_exports_minimal_fds(spark, exports, [], out).count() == 72


def test_soft_checks_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b int")
    assert validate(empty, [(["a"], "b")], Soft(0.5)).first().holds


def test_a_month_is_replaced_as_a_whole(spark):
    path = work_path(spark, "test_months", uuid.uuid4().hex)
    rows = spark.range(100).select("id", F.when(F.col("id") < 90, "2021-01").otherwise("2021-02").alias("month"))
    write_months(rows, path)
    write_months(rows.where("month = '2021-02' and id < 95"), path)
    assert spark.read.parquet(path).count() == 95


def test_a_month_without_clean_rows_is_emptied(spark):
    path = work_path(spark, "test_months", uuid.uuid4().hex)
    rows = spark.range(10).select("id", F.when(F.col("id") < 4, "2021-01").otherwise("2021-02").alias("month"))
    write_months(rows, path)
    write_months(rows.where("month = '2021-01'"), path, delivered=["2021-01", "2021-02"])
    assert spark.read.schema("id bigint, month string").parquet(path).count() == 4


def test_a_stored_search_is_not_reused_for_another_test_of_the_same_name(spark):
    df = spark.createDataFrame([(i % 2, i % 6) for i in range(12)], "a int, b int")
    folder = work_path(spark, "test_levels", uuid.uuid4().hex)
    loose, strict = (Custom("few", lambda n, null, most=most: F.count(n) <= most) for most in (3, 1))
    assert discover(df, loose, state_dir=folder).count() == 2
    with pytest.raises(ValueError):
        discover(df, strict, state_dir=folder)


def test_a_stopped_search_resumes_and_refuses_other_parameters(spark):
    rows = [(i % 6, i % 3, i % 4, (i * 7) % 5) for i in range(48)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    folder = work_path(spark, "test_levels", uuid.uuid4().hex)
    whole = sorted(map(tuple, discover(df, Exact()).collect()))
    discover(df, Exact(), state_dir=folder, max_lhs=1)
    # the first level comes from the folder: rows that would refute it are not read again
    assert sorted(map(tuple, discover(df, Exact(), state_dir=folder).collect())) == whole
    assert sorted(map(tuple, discover(df.limit(0), Exact(), state_dir=folder).collect())) == whole
    for criterion, columns in ((Delta(0.1), None), (Exact(), ["a", "b", "c"])):
        with pytest.raises(ValueError):
            discover(df, criterion, columns, state_dir=folder)
