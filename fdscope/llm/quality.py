"""Document quality by pairwise ranking (Bradley-Terry).

A linear score is learnt from preference pairs, a good document over a poor one, by logistic
loss on the difference of their features; a cut between quantiles of the labelled scores then
separates documents to keep from documents to reject.  Features describe the shape of a text:
its byte histogram, repeated words and lines, and word and line lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import SpanHash, fold, saved, text_blocks, words_of

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LINE = np.arange(256) != 10


@dataclass(frozen=True)
class PairwiseRanker:
    """A linear document score: standardised features times weights."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.spread) @ self.weights


def text_features(column: pa.Array) -> np.ndarray:
    """One feature row per text; an empty or NULL text has all zeros."""
    return np.concatenate([np.empty((0, 261))] + [
        _block_features(data, offsets) for _, data, offsets in text_blocks(column)])


def _block_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n, lengths = len(offsets) - 1, np.diff(offsets)
    text_of = np.repeat(np.arange(n), lengths)
    shares = np.bincount(text_of * 256 + data, minlength=n * 256).reshape(n, 256)
    out = [np.sqrt(shares / np.maximum(lengths, 1)[:, None])]
    hashes = SpanHash(data)
    for inside in (~_SPACE, _LINE):
        start, end, text = words_of(data, offsets, inside)
        count = np.bincount(text, minlength=n)
        key = hashes(start, end)
        again = (key[1:] == key[:-1]) & (text[1:] == text[:-1])
        repeated = np.bincount(text[1:][again], minlength=n)
        out += [(repeated / np.maximum(count, 1))[:, None],
                np.log1p(lengths / np.maximum(count, 1))[:, None]]
    return np.concatenate([*out, np.log1p(lengths)[:, None]], axis=1)


def fit_ranker(features: np.ndarray, good: np.ndarray, pairs: int = 50_000, ridge: float = 1e-3,
               seed: int = 7) -> PairwiseRanker:
    """Weights by Newton's method on the logistic loss of ``pairs`` random (good, poor) pairs.

    With only one class present there is nothing to rank and every weight is zero.
    """
    mean, spread = (features.mean(0), features.std(0) + 1e-3) if len(features) else (0.0, 1.0)
    weights = np.zeros(features.shape[1])
    if good.any() and not good.all():
        scaled, draw = (features - mean) / spread, np.random.default_rng(seed)
        better = draw.choice(np.flatnonzero(good), pairs)
        worse = draw.choice(np.flatnonzero(~good), pairs)
        gap = np.clip(scaled[better] - scaled[worse], -20, 20)
        for _ in range(12):
            lost = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
            slope = gap.T @ lost / pairs - ridge * weights
            curve = (gap * (lost * (1 - lost))[:, None]).T @ gap / pairs
            weights = weights + np.linalg.solve(curve + ridge * np.eye(len(weights)), slope)
    return PairwiseRanker(mean, spread, weights)


def score_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", folds: int = 5,
                  held_out_fold: int = 0, max_labelled: int = 10_000,
                  cut_score: float = 0.3) -> DataFrame:
    """Score every document for quality: id, held_out, score in 0..1, predicted.

    Labels are used only from documents outside the held-out fold.  Weights are fitted on at
    most ``max_labelled`` of them, drawn by a hash of the id; the cut comes from all of them,
    halfway between the upper scores of poor and the lower scores of good documents, and maps
    to ``cut_score``.  Every input row gives one output row; NULL texts count as empty and are
    scored too.  Ids labelled twice with different labels, or with NULL, teach nothing.  Without
    labels of both classes every document scores ``cut_score`` and is kept.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
             .where(F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out_fold))
             .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
             .where("label = most").select("doc_id", "label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    ranker = fit_ranker(*_training_rows(docs.join(drawn, "doc_id")))

    def score(batches):
        for batch in batches:
            ranked = ranker(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ranked)],
                                             ["doc_id", "rank_score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    ranked = saved(docs.mapInArrow(score, f"doc_id {ids}, rank_score double"))
    at = ranked.join(known, "doc_id").agg(
        F.percentile_approx(F.when(F.col("label") == 0, F.col("rank_score")), 0.99).alias("poor"),
        F.percentile_approx(F.when(F.col("label") == 1, F.col("rank_score")), 0.001).alias("good"),
        F.stddev_pop("rank_score").alias("spread")).first()
    cut = (at.poor + at.good) / 2 if None not in (at.poor, at.good) else 0.0
    offset = float(np.log(cut_score / (1 - cut_score))) + 1e-9  # the cut itself is kept
    steep = F.lit(4.0 / (at.spread or 1.0))
    margin = F.col("rank_score") - F.lit(float(cut))
    return ranked.select(
        "doc_id", (fold("doc_id", folds) == held_out_fold).alias("held_out"),
        (1 / (1 + F.exp(-margin * steep - offset))).alias("score"),
    ).withColumn("predicted", (F.col("score") >= cut_score).cast("int"))


def _training_rows(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the drawn documents; the caller bounds their number."""
    def featurize(batches):
        for batch in batches:
            rows = text_features(batch.column("text")).astype(np.float32)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])
            yield pa.RecordBatch.from_arrays(
                [flat.cast(pa.list_(pa.float32())), batch.column("label").cast(pa.int64())],
                ["features", "label"])

    rows = labelled.mapInArrow(featurize, "features array<float>, label bigint").toArrow()
    flat = rows["features"].combine_chunks()
    flat = flat.flatten() if len(rows) else pa.array([], pa.float32())
    return (flat.to_numpy(zero_copy_only=False).reshape(len(rows), 261).astype(float),
            rows["label"].to_numpy() == 1)
