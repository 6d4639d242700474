"""Where jobs keep tables they write: the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir``, or the context's
checkpoint directory); only when neither is set does it fall back to the
session's warehouse location.  Jobs never write to machine-local scratch space.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job tables."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<shared folder>/fdscope/``."""
    return "/".join([shared_dir(spark), "fdscope", *parts])


def location_key(location: str) -> str:
    """A short key for a table folder: job tables named by it persist while the data change."""
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:16]


def input_key(df: DataFrame) -> str:
    """A short key naming the file versions that ``df``, one table read from files, reads.

    Finished search levels live under this key, so a search over rewritten input
    never reuses them.  Spark lists the files and reads no column of them.
    """
    meta = F.col("_metadata")
    files = df.select(F.xxhash64(meta.file_path, meta.file_size, meta.file_modification_time).alias("f"))
    return format(files.distinct().agg(F.bit_xor("f")).first()[0] or 0, "x").replace("-", "n")
