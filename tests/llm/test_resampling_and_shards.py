"""Importance resampling and sharding against plain versions, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fdscope.llm import resampling
from fdscope.llm.resampling import resample_documents
from fdscope.llm.shards import assign_shards, jump_shards, write_shards
from fdscope.session import work_path

WORDS = "river Stone été walks green-lamp über seven 12 paper of the".split()


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[seed % 4:]) for _ in range(n))


ROWS = [(i, prose(i, 15 + i % 30)) for i in range(300)]
ROWS += [(1000, None), (1001, ""), (1002, "?! ..."), (1003, "word " * 50_000), (1004, "x" * 100_000)]


def buckets(text):
    lowered = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(x) % 10_000 for x in words + [a + b" " + b for a, b in zip(words, words[1:])]], len(words)


def plain_resampling(rows, target):
    """Scores, and the ranks that a full sort gives."""
    found = [(doc_id, *buckets(text)) for doc_id, text in rows]
    corpus = Counter(x for _, some, _ in found for x in some)
    wanted = Counter(x for text in target for x in buckets(text)[0])
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gains = [math.floor(1000 * math.log((wanted[k] + 1) * s / ((corpus[k] + 1) * t))) for k in range(10_000)]
    scored = []
    for doc_id, some, n_words in found:
        weight = sum(gains[x] for x in some) // max(1, len(some))
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(some), weight, weight + noise, n_words))
    order = sorted((x for x in scored if x[4] >= 20), key=lambda x: (-x[3], x[0] is None, x[0] or 0))
    ranks = {}
    for rank, x in enumerate(order[:len(order) * 25 // 100], 1):
        ranks.setdefault(x[:4], []).append(rank)
    return sorted(repr((*x[:4], ranks[x[:4]].pop() if ranks.get(x[:4]) else None)) for x in scored)


@pytest.mark.parametrize("samples", [16, 1])
def test_resampling_equals_a_full_sort(spark, monkeypatch, samples):
    monkeypatch.setattr(resampling, "SAMPLES", samples)
    rows = ROWS + [(None, prose(3, 40))] + [(7, prose(7, 22))] * 200  # a copy makes up a third of the rows
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id bigint, text string, weight int").repartition(9)
    target = [prose(1, 60), None, "seven rivers"]
    benchmark = spark.createDataFrame([(x,) for x in target], "text string")
    found = resample_documents(docs, benchmark).collect()
    assert sorted(repr(tuple(r)) for r in found) == plain_resampling(rows, target)


def test_long_texts_are_counted_in_parts(monkeypatch):
    whole = Counter(x for some in resampling.feature_buckets(ROWS[5][1]) for x in some.tolist())
    monkeypatch.setattr(resampling, "PART_BYTES", 9)
    parts = list(resampling.feature_buckets(ROWS[5][1]))
    assert len(parts) > 3 and Counter(x for some in parts for x in some.tolist()) == whole


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame(ROWS[:40], "doc_id bigint, text string")
    assert resample_documents(docs.limit(0), docs).count() == 0
    assert resample_documents(docs, docs.limit(0)).where("rank is not null").count() == \
        sum(buckets(t)[1] >= 20 for _, t in ROWS[:40]) // 4


def plain_jump(key, shards):
    at = following = 0
    while following < shards:
        at, key = following, (key * 2862933555777941757 + 1) % 2**64
        following = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
    return at


def test_jumps_equal_the_published_loop(spark):
    keys = [0, 1, 256, -1, 2**63 - 1, -2**63, *(random.Random(k).randrange(-2**63, 2**63) for k in range(300))]
    table = spark.createDataFrame([(k,) for k in keys], "key bigint")
    for shards in (1, 24, 1024):
        for key, place in table.select("key", jump_shards(F.col("key"), shards)).collect():
            assert tuple(place) == (plain_jump(key % 2**64, shards), plain_jump(key % 2**64, shards + 1))
    assert plain_jump(256, 1024) == 520  # a known value of the published function


def test_manifest_numbers_every_shard_without_gaps(spark):
    rows = ROWS + [(None, "a"), (None, None), *[(5, "copy")] * 300]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, shard int").repartition(6)
    found = assign_shards(docs, 5).collect()
    want = sorted(repr((d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode()))) for d, t in rows)
    assert sorted(repr(tuple(r)[:3]) for r in found) == want
    for shard in range(5):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert all(r.grown_shard in (r.shard, 5) for r in found)
    grown = {r.doc_id: r.shard for r in assign_shards(docs, 6).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in found)
    assert assign_shards(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs, 0)


def test_shards_are_written_with_all_columns(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id bigint, text string, kind int")
    folder = work_path(spark, "test_shards", hashlib.md5(str(random.random()).encode()).hexdigest())
    write_shards(docs, folder, 4)
    placed = {r.doc_id: r.shard for r in assign_shards(docs, 4).collect()}
    back = spark.read.parquet(folder)
    assert {r.doc_id: r.shard for r in back.collect()} == placed and back.columns == ["doc_id", "text", "kind", "shard"]


def test_sharding_runs_without_python(spark):
    plan = assign_shards(spark.createDataFrame([(1, "x")], "doc_id bigint, text string"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "Python" not in text and "Pandas" not in text and "Arrow" not in text
