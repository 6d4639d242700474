"""Reading the tables a discovery job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder; filters and projections push down."""
    return spark.read.parquet(table_path(base_dir, name))


def register_table(df: DataFrame, name: str) -> None:
    """Make ``df`` readable by name for SQL and ``spark.table``, as jobs take input."""
    df.createOrReplaceTempView(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or a registered view by name."""
    return spark.table(name)
