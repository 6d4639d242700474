"""Documents dealt to shards by jump consistent hashing.

A document's id alone seeds a sequence of ever larger jumps, and its shard is the last jump below
the number of shards.  No table of shards is needed, and appending a shard moves only the documents
whose sequence lands on it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import saved

# The published generator of the jumps: key * MULTIPLIER + 1 modulo 2**64.  Decimals hold the product.
MULTIPLIER = Decimal(2862933555777941757)
_KEYS = Decimal(2**64)


def jump_shards(key: Column, shards: int) -> Column:
    """The shard of a 64-bit key among ``shards``, and among one more: a struct ``shard, grown_shard``."""
    number = key.cast("decimal(20,0)")
    unsigned = F.when(number < 0, number + F.lit(_KEYS)).otherwise(number).cast("decimal(20,0)")
    start = F.struct(unsigned.alias("key"), F.lit(0).cast("bigint").alias("next"), F.lit(0).alias("shard"),
                     F.lit(0).alias("grown_shard"))

    def jump(state: Column, _: Column) -> Column:
        landed = state["next"].cast("int")
        key = ((state["key"] * F.lit(MULTIPLIER) + 1) % F.lit(_KEYS)).cast("decimal(20,0)")
        high = (key - key % F.lit(Decimal(2**33))).cast("double") / 2.0**33  # the upper 31 bits
        share = F.lit(2.0**31) / (high + 1)
        moved = F.struct(key.alias("key"), ((landed + 1) * share).cast("bigint").alias("next"),
                         F.when(landed < shards, landed).otherwise(state["shard"]).alias("shard"),
                         landed.alias("grown_shard"))
        return F.when(state["next"] <= shards, moved).otherwise(state)

    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, jump,
                       lambda state: F.struct(state["shard"].alias("shard"), state["grown_shard"].alias("grown_shard")))


def assign_shards(docs: DataFrame, shards: int = 24, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """A manifest of the documents by shard, a row for each input row.

    Columns: ``doc_id``; ``size``, the text's UTF-8 bytes and eight more for the id; ``text_crc32``;
    ``shard``; ``slot``, the row's place in its shard, without gaps from 0; and ``grown_shard``, its
    shard if one more is appended.  NULL texts count as empty.  Rows with equal ids share a shard, and
    so do those without an id.  Slots follow the table's partitions and, inside one, the ids.
    """
    if shards < 1:
        raise ValueError(f"need at least one shard, not {shards}")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    placed = saved(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(8).cast("bigint")).alias("size"),
        F.crc32(text).alias("text_crc32"), jump_shards(F.xxhash64(id_col), shards).alias("place"),
        F.spark_partition_id().alias("part")).select("*", "place.*").drop("place"))
    # rows of a shard are numbered part by part, so no task holds a whole shard
    parts = placed.groupBy("shard", "part").count()
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    in_part = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(in_part) - 1).join(parts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"),
                    "grown_shard"))


def write_shards(docs: DataFrame, folder: str, shards: int = 24, *, id_col: str = "doc_id") -> None:
    """Write all columns of the documents as Parquet, one folder ``shard=N`` for each shard.

    A shard is written by as many tasks as its size asks for.  ``folder`` must not exist yet.
    """
    placed = docs.withColumn("shard", jump_shards(F.xxhash64(id_col), shards)["shard"])
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
