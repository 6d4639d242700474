"""Jobs that read exports or keep tables, and the statistics behind single checks."""

import uuid

import pytest
from pyspark.sql import functions as F

from fdscope.jobs import catalog, cleaning
from fdscope.plans.criteria import Delta, Exact, Soft
from fdscope.plans.discovery import validate
from fdscope.session import input_key, work_path
from fdscope.sources.csv import write_csv

#: made-up readings: sensor 1 moved once, and one line is incomplete
READINGS = """select * from values
    (1, 1, 10, 50.0625, 4.1, timestamp_ntz '2021-03-01 00:00:00', 100.0, 20.0, 40.0, '2021-03'),
    (2, 1, 10, 50.0625, 4.1, timestamp_ntz '2021-03-01 00:00:05', 100.0, 20.1, 40.0, '2021-03'),
    (3, 1, 11, 50.0635, 4.1, timestamp_ntz '2021-04-01 00:00:00', 101.0, 25.0, 41.0, '2021-04'),
    (4, 2, 12, -1.0015, 4.3, timestamp_ntz '2021-03-02 00:00:00', 102.0, 20.0, 42.0, '2021-03'),
    (5, 2, 12, -1.0015, 4.3, timestamp_ntz '2021-03-03 00:00:00', null, 20.0, 42.0, '2021-03')
    as r(_c0, sensor_id, location, lat, lon, timestamp, pressure, temperature, humidity, file_month)"""


@pytest.fixture
def folder(spark):
    base = work_path(spark, "test_jobs", uuid.uuid4().hex)
    typed = spark.sql(READINGS)
    for c in ("_c0", "sensor_id", "location"):
        typed = typed.withColumn(c, F.col(c).cast("bigint"))
    for c in ("lat", "lon", "pressure", "temperature", "humidity"):
        typed = typed.withColumn(c, F.col(c).cast("double"))
    typed.write.parquet(f"{base}/readings.parquet")
    return base


def test_entry_job_reads_every_source(spark, folder):
    table = spark.read.parquet(f"{folder}/readings.parquet")
    write_csv(table, f"{folder}/export")
    table.createOrReplaceTempView("some_readings")
    columns = ["sensor_id", "location", "lat"]
    want = {("location", "sensor_id"), ("location", "lat"), ("lat", "sensor_id"), ("lat", "location")}
    for source, name in (("parquet", f"{folder}/readings.parquet"), ("csv", f"{folder}/export"),
                         ("csv_text", f"{folder}/export"), ("table", "some_readings")):
        got = catalog.run_discovery_job(spark, name, f"{folder}/out_{source}", columns=columns,
                                        source=source)
        assert {(r.lhs, r.rhs) for r in got.collect()} == want
    with pytest.raises(ValueError):
        catalog.run_discovery_job(spark, "some_readings", f"{folder}/out", source="excel")


def test_months_are_replaced_in_one_lasting_table(spark, folder):
    first = cleaning.all_months_clean_union(spark, folder).collect()
    assert sorted((r.month, r.lat) for r in first) == [
        ("2021-03", "-1.002"), ("2021-03", "50.062"), ("2021-03", "50.062"), ("2021-04", "50.063")]
    path = f"{folder}/readings.parquet"
    before = input_key(spark.read.parquet(path))
    spark.sql(READINGS).where("_c0 = 1").select(
        [F.col(f.name).cast(f.dataType) for f in spark.read.parquet(path).schema.fields]) \
        .write.mode("append").parquet(path)
    assert input_key(spark.read.parquet(path)) != before
    again = cleaning.all_months_clean_union(spark, folder)
    assert again.where("month = '2021-03'").count() == 4 and again.count() == 5


def test_statistics_of_single_checks(spark, folder):
    df = spark.read.parquet(f"{folder}/readings.parquet")
    soft = validate(df, [(["sensor_id"], "location")], Soft(0.6)).first()
    assert (soft.holds, soft.groups, soft.failing, soft.sum_top, soft.total) == (True, 2, 0, 4, 5)
    assert (soft.min_share, soft.max_values) == (pytest.approx(2 / 3), 2)
    delta = validate(df, [(["location"], "temperature")], Delta(0.1), with_metric=True).first()
    assert (delta.holds, delta.groups, delta.failing, float(delta.metric)) == (True, 3, 0, 0.1)
    exact = validate(df, [(["location"], "pressure")], Exact()).first()
    assert (exact.holds, exact.groups, exact.failing) == (False, 3, 1)
