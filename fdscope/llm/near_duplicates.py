"""Near-duplicate documents: SimHash fingerprints linked by covering locality-sensitive hashing.

A covering family of bit masks is built so that any two fingerprints within the radius agree on
all bits of at least one mask.  Grouping the distinct fingerprints by each masked value therefore
finds every link, with none lost by chance.  Groups are searched in blocks of bounded size, and a
group gives back a spanning set of its links, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shared import join_in_parts, parts_used, saved

BLOCK = 2_048  # fingerprints of one group that a task compares with as many others at once


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of a text: for each bit, what over half the shingle hashes have.

    Words are runs without white space, A-Z in lower case.  Fewer words than a shingle takes are
    one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, n, 65_536):
        some = slice(first, first + 65_536)
        values = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[some], ends[some])], "<u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def covering_masks(radius: int, seed: int = 11) -> list[int]:
    """2**(radius + 1) - 1 masks of 64 bits, one of which avoids any ``radius`` positions.

    Each bit position gets a random vector of ``radius + 1`` bits; the mask of a non-zero vector
    ``v`` has the positions whose vectors have odd overlap with ``v``.  For any ``radius``
    positions some ``v`` is orthogonal to all their vectors, and its mask has none of them.
    """
    vectors = np.random.default_rng(seed).integers(0, 2 ** (radius + 1), 64).tolist()
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and its signed 64-bit ``fingerprint``, a row for each row of ``docs``."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def hash_texts(batches):
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view("<i8"))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(hash_texts, f"doc_id {kind}, fingerprint bigint")


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values at most ``radius`` bits apart.

    The links connect whatever is within the radius, directly or through others; within a group
    links that close a circle are left out.
    """
    masked = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))))
              for k, m in enumerate(covering_masks(radius))]
    members = distinct.select("fingerprint", F.explode(F.array(*masked)).alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"),
                                        parts_used("fingerprint").alias("parts")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    # a group of several blocks is dealt out to a task for each pair of blocks
    dealt = (join_in_parts(members, shared, "key", "fingerprint")
             .select("key", "fingerprint", blocks.alias("blocks"),
                     F.pmod(F.xxhash64("fingerprint"), blocks).cast("int").alias("own"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", "fingerprint", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    cell = ["key", "low", "high"]
    ordered = dealt.repartition(*cell).sortWithinPartitions(*cell)

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            keys = frame[cell].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield _links(frame["fingerprint"].to_numpy(), np.concatenate([[0], cuts]), radius)
            rest = frame.iloc[last:]
        if rest is not None:
            yield _links(rest["fingerprint"].to_numpy(), np.array([0, len(rest)]), radius)

    return ordered.mapInPandas(link, "a bigint, b bigint").distinct()


def _links(values: np.ndarray, cuts: np.ndarray, radius: int) -> pd.DataFrame:
    """Spanning links of each run of ``values`` between two cuts."""
    found = []
    for first, last in zip(cuts[:-1], cuts[1:]):
        run, left = values[first:last].view(np.uint64), np.arange(last - first)
        while len(left) > 1:  # breadth first: who is within the radius of those just reached
            front, left = left[:1], left[1:]
            while len(front) and len(left):
                reached = []
                for x in front:
                    near = np.bitwise_count(run[left] ^ run[x]) <= radius
                    if near.any():
                        found.append(np.stack([np.full(near.sum(), values[first + x]),
                                               values[first + left[near]]], axis=1))
                        reached.append(left[near])
                        left = left[~near]
                front = np.concatenate(reached) if reached else left[:0]
    pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_duplicate_groups(docs: DataFrame, *, shingle_words: int = 4, radius: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its ``fingerprint`` (hex) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; a component has
    all that links reach and is named by its smallest id.  NULL and empty texts have fingerprint
    zero and link like others.  Repeated rows stay; a component without any id has a NULL name.
    """
    hashed = saved(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"),
                                                 parts_used("doc_id").alias("copies"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    named = distinct.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left") \
        .select("fingerprint", "first_id", "copies", F.coalesce("root", "fingerprint").alias("root"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"),
                                      parts_used("fingerprint").alias("parts"))
    named = join_in_parts(named, names, "root", "fingerprint") \
        .select("fingerprint", "component_id", F.col("copies").alias("parts"))
    return join_in_parts(hashed, named, "fingerprint", "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
