"""Health checks of the live feed and of the two processing paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.timeutil import ts_literal, utc_hour_start
from skytrace.sources.messages import distinct_messages, parse_messages, with_event_time


def topic_freshness(messages: DataFrame, as_of: dt.datetime, silence: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per topic partition: distinct offsets, their range, offsets never
    seen, the last broker timestamp and whether the partition has been
    silent longer than ``silence`` at ``as_of``.  The distinct count is
    planned on ``(partition, offset)`` first, so a few huge partitions do
    not become a few huge tasks."""
    out = messages.groupBy("kafka_partition").agg(
        F.count_distinct("kafka_offset").alias("messages"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.max("kafka_ts").alias("last_ts"),
    )
    return out.select(
        "kafka_partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        "last_ts",
        (F.col("last_ts") < ts_literal(as_of - silence)).alias("stale"),
    )


def speed_hourly_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages per UTC hour of their event time."""
    timed = with_event_time(parse_messages(distinct_messages(messages), keep=()))
    return (
        timed.where(F.col("event_time").isNotNull())
        .groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("speed_reports"))
    )


def batch_hourly_counts(flattened: DataFrame) -> DataFrame:
    """Flattened archive rows per UTC hour of their timestamp."""
    return (
        flattened.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour_start(F.col("timestamp")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("batch_reports"))
    )


def layer_reconciliation(messages: DataFrame, flattened: DataFrame) -> DataFrame:
    """Hourly report counts of the real-time path against the archive path.
    Both sides are aggregated to one row per hour before the outer join."""
    joined = speed_hourly_counts(messages).join(batch_hourly_counts(flattened), "hour_start", "full_outer")
    speed = F.coalesce(F.col("speed_reports"), F.lit(0)).cast("long")
    batch = F.coalesce(F.col("batch_reports"), F.lit(0)).cast("long")
    return joined.select(
        "hour_start", speed.alias("speed_reports"), batch.alias("batch_reports"), (speed - batch).alias("difference")
    )
