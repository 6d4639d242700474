"""Toxicity by non-negative positive-unlabelled learning.

The classifier learns from confirmed toxic documents and from unlabelled text, never from texts
labelled clean.  Unlabelled text holds some toxic documents too; given their share (the class
prior), the risk on clean text is what the unlabelled risk leaves after taking out the toxic
part, and it is kept from going below zero so that the model can't fit by denying positives.
Features are the words of a text and their first letters, hashed, present or absent; only
those that stand out in toxic documents get a weight, so a long text gathers no noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import LETTERS, SpanHash, fold, lower_case, text_blocks, words_of

HASH_BITS = 20
STEM_BYTES = 5


@dataclass(frozen=True)
class WordModel:
    """A bias and one weight for each hashed word or word beginning."""

    bias: float
    weights: np.ndarray

    def __call__(self, column: pa.Array) -> np.ndarray:
        """The log-odds of each text; a text without weighted words gets the bias."""
        out = np.full(len(column), self.bias)
        for first, text, feature in word_features(column, self.weights != 0):
            out[first:first + text.max(initial=-1) + 1] += np.bincount(text, self.weights[feature])
        return out


def word_features(column: pa.Array, wanted: np.ndarray | None = None):
    """Blocks of (first row, text, feature): the distinct hashed words and word beginnings."""
    for first, data, offsets in text_blocks(column):
        data = lower_case(data)
        start, end, text = words_of(data, offsets, LETTERS)
        hashes, shift = SpanHash(data), np.uint64(64 - HASH_BITS)
        long = end - start > STEM_BYTES
        feature = np.concatenate([hashes(start, end) >> shift,
                                  hashes(start[long], start[long] + STEM_BYTES) >> shift])
        text, feature = np.concatenate([text, text[long]]), feature.astype(np.int64)
        if wanted is not None:
            keep = wanted[feature]
            text, feature = text[keep], feature[keep]
        both = np.unique((text << HASH_BITS) | feature)
        yield first, both >> HASH_BITS, both & (2**HASH_BITS - 1)


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            steps: int = 400, rate: float = 0.05, decay: float = 2e-4) -> WordModel:
    """Minimise the non-negative risk over feature lists of toxic and of unlabelled texts.

    Without positives the model calls every text clean.
    """
    weights = np.zeros(2**HASH_BITS)
    if not positive or not unlabelled:
        return WordModel(-5.0, weights)
    positive = list({x.tobytes(): x for x in positive}.values())  # copies count once
    in_toxic = np.bincount(np.concatenate(positive), minlength=2**HASH_BITS)
    in_any = np.bincount(np.concatenate(unlabelled), minlength=2**HASH_BITS)
    # a feature of toxic texts alone is 1/prior times as common among them as in all texts;
    # two of its texts are left out as chance, so rare features need better evidence
    lift = ((in_toxic - 2) / len(positive)) / ((in_any + 1) / (len(unlabelled) + 1 / prior))
    chosen = np.flatnonzero((in_toxic >= 3) & (lift > 0.6 / prior))
    column = np.full(2**HASH_BITS, -1)
    column[chosen] = np.arange(len(chosen))

    def entries(texts):
        row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        found = column[np.concatenate(texts)]
        return row[found >= 0], found[found >= 0], len(texts)

    toxic, anything = entries(positive), entries(unlabelled)
    model, step1, step2 = np.zeros(len(chosen) + 1), 0.0, 0.0
    model[-1] = -1.0

    def output(rows):
        return np.bincount(rows[0], model[rows[1]], minlength=rows[2]) + model[-1]

    def slope(rows, by_row):
        by_row = by_row / rows[2]
        return np.append(np.bincount(rows[1], by_row[rows[0]], minlength=len(chosen)), by_row.sum())

    for k in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(output(x), -30, 30))) for x in (toxic, anything))
        clean_risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        clean = slope(anything, u) - prior * slope(toxic, p)
        gradient = prior * slope(toxic, p - 1) + clean if clean_risk >= 0 else -clean
        gradient = gradient + decay * np.append(model[:-1], 0)
        step1 = 0.9 * step1 + 0.1 * gradient
        step2 = 0.999 * step2 + 0.001 * gradient**2
        model = model - rate * (step1 / (1 - 0.9**k)) / (np.sqrt(step2 / (1 - 0.999**k)) + 1e-8)
    weights[chosen] = model[:-1]
    return WordModel(float(model[-1]), weights)


def score_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", folds: int = 3,
                   held_out_fold: int = 1, max_toxic: int = 5_000, max_unlabelled: int = 20_000,
                   cut_score: float = 0.7, cut_log_odds: float = -0.5) -> DataFrame:
    """Score every document for toxicity: id, held_out, score in 0..1, predicted.

    The model is fitted on at most ``max_toxic`` documents labelled toxic and ``max_unlabelled``
    documents read without their labels, drawn by a hash of the id outside the held-out fold; the
    class prior is the labelled share there.  Log-odds of ``cut_log_odds`` map to ``cut_score``.
    Every input row gives one output row; NULL and empty texts are scored as texts without words.
    Without toxic labels every text is called clean.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    trainable = F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out_fold)
    known = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
             .where(trainable & F.col("label").isNotNull())
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    prior = known.agg(F.avg("label")).first()[0] or 0.0
    at_random = F.xxhash64("doc_id"), F.col("doc_id")
    toxic = known.where("label = 1").orderBy(*at_random).limit(max_toxic).select("doc_id")
    anything = (docs.where(trainable).select("doc_id").distinct()
                .orderBy(*at_random).limit(max_unlabelled))
    drawn = (toxic.withColumn("toxic", F.lit(True))
             .union(anything.withColumn("toxic", F.lit(False))))
    model = fit_positive_unlabelled(*_training_texts(docs.join(drawn, "doc_id")),
                                    min(max(prior, 1e-4), 0.9))

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model(batch.column("text")))],
                ["doc_id", "log_odds"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    offset = float(np.log(cut_score / (1 - cut_score))) - cut_log_odds
    return docs.mapInArrow(score, f"doc_id {ids}, log_odds double").select(
        "doc_id", (fold("doc_id", folds) == held_out_fold).alias("held_out"),
        (1 / (1 + F.exp(-F.col("log_odds") - offset))).alias("score"),
    ).withColumn("predicted", (F.col("score") >= cut_score).cast("int"))


def _training_texts(drawn: DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Feature lists of the drawn toxic and unlabelled texts; the caller bounds their number."""
    def featurize(batches):
        for batch in batches:
            lists = [np.empty(0, np.int32)] * batch.num_rows
            for first, text, feature in word_features(batch.column("text")):
                size = np.bincount(text)
                parts = np.split(feature.astype(np.int32), np.cumsum(size)[:-1])
                lists[first:first + len(size)] = parts if len(feature) else lists[first:first + len(size)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.list_(pa.int32())), batch.column("toxic")], ["features", "toxic"])

    rows = drawn.mapInArrow(featurize, "features array<int>, toxic boolean").toArrow()
    out: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    for chunk in rows.to_batches():
        values = chunk.column("features")
        for k, toxic in enumerate(chunk.column("toxic").to_pylist()):
            out[0 if toxic else 1].append(values[k].values.to_numpy())
    return out
