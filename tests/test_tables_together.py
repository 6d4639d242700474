"""Sensor stays, mended spellings and join keys against plain versions on rows made up for the tests."""

import random
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, permutations

import pytest

from fdscope.jobs import cleaning
from fdscope.operators.placements import placement_history
from fdscope.operators.spelling import replace_spellings, replaced_spellings
from fdscope.plans.inclusion import join_keys
from fdscope.session import work_path
from fdscope.sources.tables import read_parquet_table

NAN = float("nan")


def plain_history(readings, registry):
    seen = defaultdict(list)
    for sensor, location, at in readings:
        if location is not None and at is not None:
            seen[sensor].append((at, location))
    for sensor, rows in seen.items():
        stays = []
        for at, location in sorted(rows):
            known = [(since, -place) for s, place, since in registry if s == sensor and since and since <= at]
            if not stays or stays[-1][0] != location:
                stays.append([location, at, at, 0, 0])
            stays[-1][2] = at
            stays[-1][3] += 1
            stays[-1][4] += not known or -max(known)[1] != location
        yield from ((sensor, n, *stay) for n, stay in enumerate(stays, 1))


def history_rows(found):
    return sorted(map(tuple, found.select("sensor_id", "stay", "location", "first_seen", "last_seen", "rows",
                                          "off_registry").collect()), key=repr)


def test_stays_equal_a_walk_over_each_sensor(spark):
    draw, start = random.Random(5), datetime(2021, 3, 28, 0, 30)
    readings = [(draw.choice([1, 1, 1, 2, None]), draw.choice([7, 7, 7, 8, None]),
                 draw.choice([start + timedelta(minutes=draw.randrange(600)), None, start])) for _ in range(900)]
    readings += readings[:50]
    registry = [(1, 7, start + timedelta(hours=1)), (1, 8, start + timedelta(hours=4)), (1, 7, None), (3, 7, start)]
    registry += registry[:1]
    rows = spark.createDataFrame(readings, "sensor_id bigint, location bigint, timestamp timestamp_ntz")
    sites = spark.createDataFrame(registry, "sensor_id bigint, location bigint, valid_from timestamp_ntz")
    assert history_rows(placement_history(rows.repartition(5), sites)) == sorted(
        plain_history(readings, registry), key=repr)
    assert placement_history(rows.limit(0), sites).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stays_of_the_readings(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    readings = read_parquet_table(spark, folder, "readings").select("sensor_id", "location", "timestamp")
    sites = read_parquet_table(spark, folder, "sensor_sites").select("sensor_id", "location", "valid_from")
    assert history_rows(cleaning.sensor_placement_history(spark, folder)) == sorted(
        plain_history(map(tuple, readings.collect()), list(map(tuple, sites.collect()))), key=repr)


def test_the_commonest_spelling_wins(spark):
    towns = ["Gent"] * 3 + ["gent ", "GENT", None, "", " ", "Évora", "évora", "Evora", "b", "B"]
    table = spark.createDataFrame([(n, t, "same") for n, t in enumerate(towns)], "n int, `a town` string, kind string")
    replaced = replaced_spellings(table)
    assert {(r.column, r.value, r.replacement, r.rows) for r in replaced.collect()} == {
        ("a town", "gent ", "Gent", 1), ("a town", "GENT", "Gent", 1), ("a town", " ", "", 1),
        ("a town", "évora", "Évora", 1), ("a town", "b", "B", 1)}
    mended = [r["a town"] for r in replace_spellings(table, replaced).orderBy("n").collect()]
    assert mended == ["Gent"] * 5 + [None, "", "", "Évora", "Évora", "Evora", "B", "B"]
    assert replaced_spellings(table.select("n")).count() == 0


def plain_join_keys(tables):
    """Every candidate of up to three column pairs by the definition; columns are (name, family)."""
    held, out = set(), set()
    for size in (1, 2, 3):
        for child, (ours, rows) in tables.items():
            for parent, (theirs, others) in tables.items():
                if child == parent:
                    continue
                for cs in combinations(sorted(ours), size):
                    for ps in permutations(sorted(theirs), size):
                        pairs = tuple(zip(cs, ps))
                        if any(ours[c][1] != theirs[p][1] for c, p in pairs) or size > 1 and any(
                                (child, parent, part) not in held for part in combinations(pairs, size - 1)):
                            continue
                        keys = {k for r in rows if whole(k := tuple(r[ours[c][0]] for c in cs))}
                        counts = Counter(k for r in others if whole(k := tuple(r[theirs[p][0]] for p in ps)))
                        if keys and keys <= counts.keys():
                            held.add((child, parent, pairs))
                            out.add((child, ",".join(cs), parent, ",".join(ps), len(keys), max(counts[k] for k in keys)))
    return out


def whole(key):
    return all(v is not None and v == v for v in key)


def test_join_keys_equal_the_definition(spark):
    draw = random.Random(2)
    big = [(draw.randrange(6), draw.randrange(6), draw.choice([0.0, 1.5, NAN, None]), draw.choice("abc"), None)
           for _ in range(60)]
    small = [(r[0], r[1], -0.0 if r[2] == 0 else r[2], r[3]) for r in big[:9]] + [(None, 99, NAN, None)]
    tables = {"big": ("a bigint, b int, x double, t string, none int", big),
              "small": ("d int, c bigint, y double, u string", small)}
    frames = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in tables.items()}
    family = {"bigint": "int"}
    plain = {name: ({c.split()[0]: (n, family.get(c.split()[1], c.split()[1])) for n, c in enumerate(schema.split(", "))}, rows)
             for name, (schema, rows) in tables.items()}
    want = plain_join_keys(plain)
    assert {tuple(r) for r in join_keys(frames).collect()} == want
    assert max(len(k[1].split(",")) for k in want) == 3
    assert join_keys({name: df.limit(0) for name, df in frames.items()}).count() == 0


def test_dependencies_hidden_by_spelling(spark):
    folder = work_path(spark, "test_spelling", uuid.uuid4().hex)
    rows = [(1, "Gent", "x"), (1, "gent ", "x"), (1, "Gent", "y"), (2, "Brugge", "x"), (2, "Brugge", "X"),
            (3, None, "z"), (3, None, "z"), (4, "BRUGGE", "z")]
    spark.createDataFrame(rows, "code int, city string, flag string").write.parquet(f"{folder}/station_hours.parquet")
    found = cleaning.fds_hidden_by_spelling(spark, folder)
    # mended, code determines city; only the second spelling of Gent broke that
    assert [tuple(r) for r in found.collect()] == [("code", "city", 1, 1)]
    mended = read_parquet_table(spark, folder, "station_hours").where("city = trim(city) and city != upper(city) and flag != 'X'")
    mended.write.parquet(f"{folder}/plain/station_hours.parquet")
    assert cleaning.fds_hidden_by_spelling(spark, f"{folder}/plain").count() == 0
