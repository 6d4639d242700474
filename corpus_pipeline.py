"""From raw documents to token ids: quality, toxicity, near-duplicates, benchmark text, encoding.

Each stage reads what the one before it kept.  A stage's verdict on a row holds for every row with
that ``doc_id``; rows without an id can't be told apart and stay in all filters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fdscope.llm.decontamination import find_benchmark_passages
from fdscope.llm.near_duplicates import near_duplicate_groups
from fdscope.llm.pieces import encode_pieces
from fdscope.llm.quality import score_quality
from fdscope.llm.toxicity import score_toxicity
from fdscope.session import work_path
from fdscope.sources.tables import read_parquet_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = score_quality(docs, read_parquet_table(spark, sf_dir, "labels"))
    return _without(docs, scores.where("predicted = 0"))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    scores = score_toxicity(docs, read_parquet_table(spark, sf_dir, "labels"))
    return _without(docs, scores.where("predicted = 1"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicate_groups(docs)
    rest = _without(docs, groups.where("doc_id != component_id"))
    return rest.where("doc_id is null").union(rest.where("doc_id is not null").dropDuplicates(["doc_id"]))


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages.

    Items of up to four words are common phrases, which only a document of nothing else is dropped for.
    """
    benchmark = read_parquet_table(spark, sf_dir, "benchmark")
    return _without(docs, find_benchmark_passages(docs, benchmark, least_words=5))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_text", keep_clean_of_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read again by the next."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_parquet_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
