"""Approximate nearest neighbours by cross-polytope hashing with many probes.

A fast pseudo-rotation (random signs and a Hadamard transform, three times) turns each unit
vector, and its bucket is the signed axis it comes closest to.  Each table has its own rotation.
A query probes the buckets of a table from its nearest axis on, until they hold a set share of
all vectors; everything found there is ranked by exact distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8_192  # vectors, or queries, that a task holds of one bucket


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation of the rows, padded with zeros to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    draw = np.random.default_rng(seed)
    for _ in range(3):
        out = out * draw.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            out, half = out.reshape(len(vectors), size), half * 2
    return out / size**1.5


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each vector is to every signed axis of a table; the bucket is the largest."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = rotate(unit, table)
    return np.concatenate([turned, -turned], axis=1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, k: int = 10, tables: int = 1,
                       share: float = 0.75, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Queries are the rows where ``is_query`` (over ``vec_id``) holds; candidates are all other
    ids.  A query probes each table until its buckets hold ``share`` of all vectors, and more than
    ``k`` of them.  The default suits vectors that are nearly random, whose neighbours hardly stand
    out; where they do, a small ``share`` of several ``tables`` finds them with far less work.
    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (the distance in double precision); ties go to the
    smaller id.  Vectors that are NULL, zero, of another length than most, or hold NULL or
    non-finite components take no part, nor do rows without id; an id that repeats counts once,
    at its nearest vector.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    points = (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"))
              .where(F.col("vec_id").isNotNull() & usable)
              .withColumn("embedding", F.col("embedding").cast("array<double>")))
    sizes = points.groupBy(F.size("embedding").alias("size")).count()
    size = (sizes.orderBy(F.desc("count"), "size").first() or [1])[0]
    points = points.where(F.size("embedding") == size)
    kind = points.schema["vec_id"].dataType.simpleString()

    def hash_points(batches):
        for batch in batches:
            rows = _matrix(batch.column("embedding"), size)
            for table in range(tables):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), table, np.int32)),
                     pa.array(axis_scores(rows, table).argmax(1).astype(np.int32)),
                     batch.column("vec_id"), batch.column("embedding")],
                    ["table", "bucket", "vec_id", "embedding"])

    hashed = points.mapInArrow(
        hash_points, f"table int, bucket int, vec_id {kind}, embedding array<double>")
    queries = points.where(is_query)
    # two buckets for each dimension and table: a few hundred numbers, however many vectors
    held = np.zeros((tables, 2 << max(0, size - 1).bit_length()), np.int64)
    for row in hashed.groupBy("table", "bucket").count().toLocalIterator():
        held[row.table, row.bucket] = row["count"]
    blocks, query_blocks = -(-held // BLOCK), -(-queries.count() // BLOCK)

    def probe(batches):
        for batch in batches:
            rows = _matrix(batch.column("embedding"), size)
            for table in range(tables):
                order = np.argsort(-axis_scores(rows, table), axis=1, kind="stable")
                before = np.cumsum(held[table][order], axis=1) - held[table][order]
                wanted = (before < max(share * held[table].sum(), k + 1)) & (held[table][order] > 0)
                row, place = np.nonzero(wanted)
                bucket = order[row, place]
                copies = blocks[table][bucket]
                row, bucket = np.repeat(row, copies), np.repeat(bucket, copies)
                block = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                for first in range(0, len(row), 8_192):
                    some = slice(first, first + 8_192)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row[some]), table, np.int32)),
                         pa.array(bucket[some].astype(np.int32)), pa.array(block[some].astype(np.int32)),
                         batch.column("vec_id").take(pa.array(row[some])),
                         batch.column("embedding").take(pa.array(row[some]))],
                        ["table", "bucket", "block", "vec_id", "embedding"])

    probes = queries.mapInArrow(
        probe, f"table int, bucket int, block int, vec_id {kind}, embedding array<double>")
    probes = probes.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(max(query_blocks, 1))))
    in_bucket = F.element_at(F.lit([int(x) for x in blocks.ravel()]),
                             F.col("table") * blocks.shape[1] + F.col("bucket") + 1)
    hashed = (hashed.withColumn("block", F.pmod(F.xxhash64("vec_id"), in_bucket).cast("int"))
              .withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                              F.lit(max(query_blocks, 1) - 1).cast("bigint")))))

    def rank(near: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(near) and len(asked):
            near = near.sort_values("vec_id")
            rows = np.stack(near["embedding"].to_numpy())
            ids, starts = np.unique(near["vec_id"].to_numpy(), return_index=True)
            for query, vector in zip(asked["vec_id"], asked["embedding"]):
                distance = np.sqrt(((rows - vector) ** 2).sum(axis=1))
                distance = np.minimum.reduceat(distance, starts)  # the nearest row of each id
                distance[ids == query] = np.inf
                order = np.flatnonzero(distance <= np.partition(distance, min(k, len(ids)) - 1)[min(k, len(ids)) - 1])
                order = order[np.lexsort((ids[order], distance[order]))]
                order = order[distance[order] < np.inf][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[order], "score": distance[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    cell = ["table", "bucket", "block", "query_block"]
    found = hashed.groupBy(*cell).cogroup(probes.groupBy(*cell)).applyInPandas(
        rank, f"query_id {kind}, vec_id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
