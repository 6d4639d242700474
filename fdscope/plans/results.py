"""Text reports of dependency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_lines(deps: DataFrame) -> DataFrame:
    """Dependencies as ``a,b -> c`` text, one ``dependency`` row each."""
    return deps.select(F.concat_ws(" -> ", "lhs", "rhs").alias("dependency"))


def write_report(lines: DataFrame, path: str, none_message: str = "no dependency found",
                 noun: str = "dependencies") -> int:
    """Write report lines plus a count line (or ``none_message``) as text to ``path``.

    The lines are written by Spark as a sorted text table; the summary goes in
    a one-line ``_summary`` table beside it.  Returns the number of lines.
    """
    lines = lines.select(F.col(lines.columns[0]).alias("value"))
    count = lines.count()
    spark = lines.sparkSession
    summary = f"{count} {noun} found" if count else none_message
    lines.orderBy("value").coalesce(1).write.mode("overwrite").text(f"{path}/lines")
    spark.createDataFrame([(summary,)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/summary")
    return count
