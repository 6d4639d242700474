"""Where each sensor stood and when, told from its readings and checked against the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def registered_spans(registry: DataFrame) -> DataFrame:
    """Each registered placement with the time the next one starts: ``_sensor, registered, since, until``.

    Repeated registrations count once; of two locations from the same moment the smaller one is taken.
    """
    following = Window.partitionBy("_sensor").orderBy("since")
    return (registry.where("valid_from is not null")
            .groupBy(F.col("sensor_id").alias("_sensor"), F.col("valid_from").alias("since"))
            .agg(F.min("location").alias("registered"))
            .withColumn("until", F.lead("since").over(following)))


def placement_history(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per stay: a longest run of a sensor's readings, by time, from one location.

    Columns: ``sensor_id``, ``stay`` (from 1 within the sensor), ``location``, ``first_seen``,
    ``last_seen``, ``rows`` and ``off_registry`` (rows from elsewhere than registered at their
    time, or from before any registration).  Readings of one moment are taken by location.
    Readings without location or time are left out.

    Runs are found within each sensor's hours, so a busy sensor is spread over many tasks.  Only
    one row an hour then meets the sensor's others, to tell which hours go on with the stay before.
    """
    at, hour = F.col("timestamp"), ["sensor_id", "day", "hour"]
    seen = (readings.where("location is not null and timestamp is not null")
            .join(registered_spans(registry),
                  (F.col("sensor_id") == F.col("_sensor")) & (at >= F.col("since"))
                  & (F.col("until").isNull() | (at < F.col("until"))), "left")
            .select("sensor_id", "location", "timestamp", F.to_date("timestamp").alias("day"),
                    F.hour("timestamp").alias("hour"),
                    (~F.col("location").eqNullSafe(F.col("registered"))).alias("off")))
    in_hour = Window.partitionBy(*hour).orderBy("timestamp", "location")
    moved = ~F.lag("location").over(in_hour).eqNullSafe(F.col("location"))
    runs = (seen.withColumn("moved", moved.cast("int"))
            .withColumn("run", F.sum("moved").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*hour, "run")
            .agg(F.min("location").alias("location"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("rows"),
                 F.count_if("off").alias("off_registry")))
    by_time = Window.partitionBy("sensor_id").orderBy("day", "hour")
    hours = (runs.groupBy(*hour)
             .agg(F.min_by("location", "run").alias("opening"), F.max_by("location", "run").alias("closing"),
                  F.max("run").alias("runs"))
             .withColumn("goes_on", F.lag("closing").over(by_time).eqNullSafe(F.col("opening")).cast("int"))
             .withColumn("before", F.sum(F.col("runs") - F.col("goes_on")).over(
                 by_time.rowsBetween(Window.unboundedPreceding, 0)) - F.col("runs"))
             .select(*[F.col(c).alias(f"_{c}") for c in hour], "before"))
    same_hour = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in hour]
    return (runs.join(hours, same_hour[0] & same_hour[1] & same_hour[2])
            .groupBy("sensor_id", (F.col("before") + F.col("run")).alias("stay"))
            .agg(F.min("location").alias("location"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"), F.sum("rows").alias("rows"),
                 F.sum("off_registry").alias("off_registry")))
