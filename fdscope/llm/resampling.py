"""Documents drawn to resemble a target text collection, by hashed n-gram importance weights.

Words and word pairs are counted in buckets, over all documents and over the target.  A bucket's
gain is the log ratio of its smoothed shares, a document's weight is the mean gain of its features,
and the highest weights plus Gumbel noise are a weighted draw without replacement.  The exact rank
of every drawn document comes from parallel sorting by regular sampling: each task sorts a run and
gives regular samples of it, splitters among the samples cut all runs into segments, each segment
is merged on its own, and the sizes of the segments before it give its first rank.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import saved

BUCKETS = 10_000
PART_BYTES = 1_000_000  # longer texts are counted part by part
SAMPLES = 16  # regular samples of the runs for each segment
_WORDS = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or 48 <= b < 58 or 97 <= b < 123 else 32
               for b in range(256))


def feature_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of a text's words and pairs of neighbouring words, repeats included, part by part.

    Words are runs of letters and digits, A-Z in lower case.
    """
    data, first, before = (text or "").encode().translate(_WORDS), 0, None
    while first < len(data):
        last = data.find(b" ", first + PART_BYTES)
        last = len(data) if last < 0 else last
        words = data[first:last].split()
        first = last
        if not words:
            continue
        single = list(map(crc32, words))
        if before is not None:
            start, rest = [before, *single[:-1]], words
        else:
            start, rest = single[:-1], words[1:]
        before = single[-1]
        pairs = list(map(crc32, rest, map(crc32, repeat(b" "), start)))
        yield np.array(single + pairs, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column ``text`` fall in each bucket."""
    def count(batches):
        held = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for buckets in feature_buckets(text.as_py()):
                    held += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    counts = texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a number per bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample_documents(docs: DataFrame, target: DataFrame, *, percent: int = 25, least_words: int = 20,
                       seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                       target_text_col: str = "text") -> DataFrame:
    """Weigh every document and draw ``percent`` of those with ``least_words`` words or more.

    Columns: ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus noise that depends on
    ``seed`` and the id alone) and ``rank``, from 1 for the highest score; ties go to the smaller
    id, and ``rank`` is NULL where a document isn't drawn.  NULL texts count as empty; texts without
    words have weight 0.  Rows without an id are noised like one with an empty id and come last in
    ties.  Every input row gives one output row, and repeated rows are drawn one by one.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target.select(F.col(target_text_col).alias("text"))))

    def weigh(batches):
        for batch in batches:
            sizes, sums = [], []
            for text in batch.column("text"):
                parts = [(len(x), int(gains[x].sum())) for x in feature_buckets(text.as_py())]
                sizes.append(sum(n for n, _ in parts))
                sums.append(sum(gain for _, gain in parts))
            weights = [gain // max(n, 1) for n, gain in zip(sizes, sums)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(weights, pa.int64())], ["doc_id", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_text).cast("binary"), 256), 1, 8), 16, 10)
               .cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = (docs.mapInArrow(weigh, f"doc_id {kind}, n_features bigint, weight bigint")
              .withColumn("score", F.col("weight") + noise))
    drawable = F.col("n_features") >= 2 * least_words - 1  # n words have n - 1 pairs
    return _ranked(scored, drawable, percent)


def _ranked(scored: DataFrame, drawable, percent: int) -> DataFrame:
    """``scored`` with the ranks of the highest ``percent`` of its drawable rows."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    runs = saved(scored.withColumn("drawable", drawable).sortWithinPartitions(F.desc("drawable"), *order)
                 .withColumn("row", F.monotonically_increasing_id()))
    in_run = F.col("row").bitwiseAND((1 << 33) - 1)
    sizes = runs.where("drawable").groupBy(F.shiftright("row", 33)).count()
    segments, size = sizes.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    step = max(1, size // (SAMPLES * max(segments, 1)))
    keys = ["score", "doc_id", "row"]
    samples = sorted(_place(*r) for r in runs.where(F.col("drawable") & (in_run % step == step // 2))
                     .select(keys).collect())  # at most a few dozen rows of each run
    splitters = samples[SAMPLES::SAMPLES]

    def cut(batches):
        for batch in batches:
            places = map(_place, *(batch.column(c).to_pylist() for c in keys))
            segment = [bisect_right(splitters, p) if d else None
                       for p, d in zip(places, batch.column("drawable").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment, pa.int32())],
                                             [*batch.schema.names, "segment"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema.fields)
    placed = runs.mapInArrow(cut, f"{schema}, segment int")
    before = [0] * (len(splitters) + 2)  # drawable rows before each segment
    for row in placed.where("drawable").groupBy("segment").count().collect():
        before[row.segment + 1] = row["count"]
    before = np.cumsum(before).tolist()
    drawn = size * percent // 100
    first = F.element_at(F.lit(before), F.col("segment") + 1)
    needed = F.col("drawable") & (first < drawn)
    in_segment = Window.partitionBy("segment").orderBy(*order, "row")
    rank = first + F.row_number().over(in_segment)
    ranked = placed.where(needed).withColumn("rank", rank)
    rest = placed.where(~needed | F.col("segment").isNull()).withColumn("rank", F.lit(None).cast("bigint"))
    out = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).union(rest)
    return out.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("bigint").alias("rank"))


def _place(score: int, doc_id, row: int) -> tuple:
    """Sorts rows by descending score, then by id with missing ids last, then by row."""
    return -score, doc_id is None, 0 if doc_id is None else doc_id, row
