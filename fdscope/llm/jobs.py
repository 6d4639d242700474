"""Jobs over a folder of training-data tables: documents, labels, benchmark, pages, embeddings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import read_parquet_table
from .alignment import align_tokenizers
from .decontamination import find_benchmark_passages
from .near_duplicates import near_duplicate_groups
from .neighbours import nearest_neighbours
from .pages import extract_main_text
from .pieces import decode_pieces, encode_pieces
from .quality import score_quality
from .resampling import resample_documents
from .shards import assign_shards
from .token_counts import count_tokens
from .token_files import read_token_files, write_token_files
from .toxicity import score_toxicity


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(read_parquet_table(spark, folder, "documents"))


def documents_with_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_benchmark_passages(read_parquet_table(spark, folder, "documents"),
                                   read_parquet_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return score_quality(read_parquet_table(spark, folder, "documents"),
                         read_parquet_table(spark, folder, "labels"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token number of every document, with digests of its ids and of the text they decode to."""
    decoded = decode_pieces(encode_pieces(read_parquet_table(spark, folder, "documents")))
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_parquet_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token files, then read back each one's place, length and checksum."""
    target = work_path(spark, "token_files", uuid.uuid4().hex)
    write_token_files(read_parquet_table(spark, folder, "documents"), target)
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read_parquet_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_parquet_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    return score_toxicity(read_parquet_table(spark, folder, "documents"),
                          read_parquet_table(spark, folder, "labels"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return align_tokenizers(read_parquet_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of those drawn by it."""
    return resample_documents(read_parquet_table(spark, folder, "documents"),
                              read_parquet_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, decided by its id and the number of shards (law ``key``)."""
    placed = assign_shards(read_parquet_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
