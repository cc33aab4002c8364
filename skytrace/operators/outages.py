"""Outages of the flight data API and of the live topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.timeutil import ts_literal
from skytrace.operators.sequence import key_tiebreak, key_time, ordering_key, with_last_marker, with_previous
from skytrace.sources.captures import OK

SILENCE = dt.timedelta(minutes=5)


def api_outages(polls: DataFrame) -> DataFrame:
    """Each run of failed polls (any status but 200, timeouts included), over
    all collectors; it ends at the next poll that succeeds."""
    order = ["fetched_at", "poll_id"]
    rows = polls.select(
        F.lit("api").alias("component"), *order, F.coalesce(F.col("http_status") == OK, F.lit(False)).alias("ok")
    )
    paired = with_previous(rows, "component", order, ["ok"], keep_bucket=True)
    after_success = F.coalesce(F.col("prev_ok"), F.lit(True))
    # The first success after a run belongs to it, as its end.
    marked = paired.withColumn("ends", F.col("ok") & ~after_success).withColumn(
        "start", F.when(~F.col("ok") & after_success, ordering_key(*order))
    )
    runs = with_last_marker(marked, "component", order, "start", "outage").where(~F.col("ok") | F.col("ends"))
    found = runs.groupBy("component", "outage").agg(
        F.max(F.when(F.col("ends"), F.col("fetched_at"))).alias("outage_end"), F.count_if(~F.col("ok")).alias("failed_polls")
    )
    return found.select(
        "component", key_time(F.col("outage")).alias("outage_start"), key_tiebreak(F.col("outage")).alias("first_poll_id"),
        "outage_end", "failed_polls",
    )


def topic_outages(messages: DataFrame, as_of: dt.datetime, silence: dt.timedelta = SILENCE) -> DataFrame:
    """Each time longer than ``silence`` without a message on any partition;
    one that lasts at ``as_of`` has no end."""
    limit = int(silence.total_seconds() * 1_000_000)
    times = messages.select(F.lit("topic").alias("component"), "kafka_ts").distinct()
    paired = with_previous(times, "component", ["kafka_ts"])
    gaps = paired.where(F.unix_micros("kafka_ts") - F.unix_micros("prev_kafka_ts") > limit).select(
        F.col("prev_kafka_ts").alias("outage_start"), F.col("kafka_ts").alias("outage_end")
    )
    last = messages.agg(F.max("kafka_ts").alias("outage_start")).where(F.col("outage_start") < ts_literal(as_of - silence))
    found = gaps.unionByName(last.withColumn("outage_end", F.lit(None).cast("timestamp")))
    return found.select(
        F.lit("topic").alias("component"), "outage_start", F.lit(None).cast("long").alias("first_poll_id"),
        "outage_end", F.lit(None).cast("long").alias("failed_polls"),
    )
