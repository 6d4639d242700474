"""Structured Streaming forms of the dependency checks.

Readings arrive as files.  A streaming aggregation keeps, per column set and
group of equal values, the running minimum, maximum and non-NULL count of
every column plus the row count -- all in Spark's checkpointed state store, so
a restart resumes where it stopped and every file is processed exactly once.
Each micro-batch emits only the groups it changed (``update`` mode); a
``foreachBatch`` sink writes what matters from them under the batch id,
replacing that batch's output if a batch is replayed after a failure.

Breaking an exact dependency is permanent: once a group holds two values it
keeps them.  So the violating groups of all batches together are exactly the
violating groups of the whole stream, and final results are plain batch
aggregates over the per-batch outputs.
"""

from __future__ import annotations

from itertools import combinations
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.discovery import lhs_text


def read_file_stream(spark: SparkSession, source: str, schema: T.StructType,
                     files_per_batch: int = 1) -> DataFrame:
    """Parquet files of ``source`` as a stream, oldest first, ``files_per_batch`` per batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(source))


def _set_rows(df: DataFrame, columns: Sequence[str], sets: Sequence[tuple[int, ...]],
              extra: Sequence[str]) -> DataFrame:
    """One row per input row and column set: the set id and the set's values (others NULL).

    This is the streaming equivalent of ``GROUPING SETS``: the set id is part
    of the key, so a real NULL never meets a column outside the set.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for sid, s in enumerate(sets):
        vals = [F.col(f"`{c}`") if i in s else F.lit(None).cast(fields[c])
                for i, c in enumerate(columns)]
        structs.append(F.struct(F.lit(sid).alias("set_id"),
                                *[v.alias(f"k{i}") for i, v in enumerate(vals)]))
    return df.select(
        F.explode(F.array(*structs)).alias("_s"),
        *[F.col(f"`{c}`").alias(f"v{i}") for i, c in enumerate(columns)], *extra
    ).select("_s.*", *[f"v{i}" for i in range(len(columns))], *extra)


def group_extremes_stream(df: DataFrame, columns: Sequence[str], sets: Sequence[tuple[int, ...]],
                          rhs: Sequence[int], file_column: str | None = None) -> DataFrame:
    """Running per-group extremes of the ``rhs`` columns for every column set."""
    extra = [file_column] if file_column else []
    rows = _set_rows(df, columns, sets, extra)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for r in rhs:
        v = F.col(f"v{r}")
        aggs += [F.min(v).alias(f"lo{r}"), F.max(v).alias(f"hi{r}"), F.count(v).alias(f"nn{r}")]
    if file_column:
        aggs.append(F.max(file_column).alias("last_file"))
    return rows.groupBy("set_id", *[f"k{i}" for i in range(len(columns))]).agg(*aggs)


def _breaks(r: int) -> Column:
    lo, hi, nn = F.col(f"lo{r}"), F.col(f"hi{r}"), F.col(f"nn{r}")
    return ~(lo.eqNullSafe(hi) & ((nn == 0) | (nn == F.col("rows"))))


#: state store kept in RocksDB on local disk, with snapshots in the checkpoint folder
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def _use_disk_state(spark: SparkSession) -> None:
    """Keep group state in RocksDB unless the session chose a provider of its own.

    The default provider holds every group of every column set in executor
    memory, which grows with the data; RocksDB spills it to disk.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def _run(stream: DataFrame, out_dir: str, checkpoint: str, handle) -> None:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        handle(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    _use_disk_state(stream.sparkSession)

    query = (stream.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(each_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _batch_outputs(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(out_dir)
    except Exception as err:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def refutation_by_file(spark: SparkSession, source: str, schema: T.StructType,
                       columns: Sequence[str], state_dir: str, max_lhs: int = 3,
                       file_column: str = "file_month") -> DataFrame:
    """For every candidate ``X -> A``, the file whose arrival first refuted it.

    Files must arrive in order, one per micro-batch.  Returns ``lhs, rhs,
    refuted_in`` with ``refuted_in`` NULL for candidates still holding.
    """
    n = len(columns)
    sets = [s for k in range(1, max_lhs + 1) for s in combinations(range(n), k)]
    stream = group_extremes_stream(read_file_stream(spark, source, schema), columns, sets,
                                   list(range(n)), file_column)
    names = {sid: s for sid, s in enumerate(sets)}

    def refuted(batch: DataFrame) -> DataFrame:
        flags = F.array(*[F.when(_breaks(r), F.lit(r)) for r in range(n)])
        broken = batch.select("set_id", "last_file", F.explode(F.array_compact(flags)).alias("rhs"))
        return broken.groupBy("set_id", "rhs").agg(F.min("last_file").alias("refuted_in"))

    out = f"{state_dir}/refutations"
    _run(stream, out, f"{state_dir}/checkpoint", refuted)
    found = _batch_outputs(spark, out, "set_id int, rhs int, refuted_in string") \
        .groupBy("set_id", "rhs").agg(F.min("refuted_in").alias("refuted_in"))
    cands = spark.createDataFrame(
        [(sid, r, lhs_text(columns[i] for i in s), columns[r])
         for sid, s in names.items() for r in range(n) if r not in s],
        "set_id int, rhs int, lhs string, rhs_name string")
    return (cands.join(found, ["set_id", "rhs"], "left")
            .select("lhs", F.col("rhs_name").alias("rhs"), "refuted_in"))


def rule_violation_counts(spark: SparkSession, source: str, schema: T.StructType,
                          rules: Sequence[tuple[int, Sequence[str], str]], state_dir: str) -> DataFrame:
    """Breaking groups of each exact rule ``(rule_id, lhs, rhs)`` over the whole stream."""
    columns = sorted({c for _, lhs, rhs in rules for c in (*lhs, rhs)})
    index = {c: i for i, c in enumerate(columns)}
    sets = sorted({tuple(sorted(index[c] for c in lhs)) for _, lhs, _ in rules})
    set_id = {s: j for j, s in enumerate(sets)}
    rhs = sorted({index[r] for _, _, r in rules})
    stream = group_extremes_stream(read_file_stream(spark, source, schema), columns, sets, rhs)
    keys = [f"k{i}" for i in range(len(columns))]

    def broken_groups(batch: DataFrame) -> DataFrame:
        flags = F.array(*[F.when(_breaks(r), F.lit(r)) for r in rhs])
        return batch.select("set_id", *keys, F.explode(F.array_compact(flags)).alias("rhs"))

    out = f"{state_dir}/violations"
    _run(stream, out, f"{state_dir}/checkpoint", broken_groups)
    key_types = ", ".join(f"k{i} {schema[c].dataType.simpleString()}" for i, c in enumerate(columns))
    broken = _batch_outputs(spark, out, f"set_id int, {key_types}, rhs int") \
        .select("set_id", *keys, "rhs").distinct() \
        .groupBy("set_id", "rhs").agg(F.count(F.lit(1)).alias("violating_groups"))
    rule_rows = spark.createDataFrame(
        [(rid, set_id[tuple(sorted(index[c] for c in lhs))], index[r]) for rid, lhs, r in rules],
        "rule_id bigint, set_id int, rhs int")
    return (rule_rows.join(broken, ["set_id", "rhs"], "left")
            .select("rule_id", F.coalesce("violating_groups", F.lit(0)).cast("bigint")
                    .alias("violating_groups"))
            .withColumn("holds", F.col("violating_groups") == 0))


def sensor_ranges(spark: SparkSession, source: str, schema: T.StructType, state_dir: str,
                  key: str = "sensor_id", time_column: str = "timestamp",
                  value_column: str = "temperature") -> DataFrame:
    """Running row count, time range and value range (NaN skipped) per sensor."""
    v = F.col(value_column)
    clean = F.when(~F.isnan(v), v)
    stream = (read_file_stream(spark, source, schema).groupBy(key)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.min(time_column).alias("first_seen"), F.max(time_column).alias("last_seen"),
                   F.min(clean).alias(f"min_{value_column}"),
                   F.max(clean).alias(f"max_{value_column}")))
    out = f"{state_dir}/ranges"
    _run(stream, out, f"{state_dir}/checkpoint", lambda batch: batch)
    ts = schema[time_column].dataType.simpleString()
    vt = schema[value_column].dataType.simpleString()
    kt = schema[key].dataType.simpleString()
    outputs = _batch_outputs(
        spark, out, f"{key} {kt}, rows bigint, first_seen {ts}, last_seen {ts}, "
                    f"min_{value_column} {vt}, max_{value_column} {vt}, batch int")
    # the latest update of each sensor is its state after the last file
    latest = F.max_by(F.struct(*[c for c in outputs.columns if c not in (key, "batch")]), "batch")
    return outputs.groupBy(key).agg(latest.alias("s")).select(key, "s.*")
