"""Collector-side operators: message encoding and the audits of captured
polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.records import encode_record
from skytrace.functions.timeutil import floor_to_seconds, utc_hour_start
from skytrace.operators.sequence import ordering_key
from skytrace.sources.captures import OK, kept_vectors, payload_document

HEALTH_WINDOW_SECONDS = 300
RATE_LIMITED = 429


def encode_messages(reports: DataFrame, time_col: str = "poll_time", key: str = "report_id") -> DataFrame:
    """Each state record as the JSON text published to the live topic:
    ``timestamp`` as ISO-8601 UTC text plus the 17 fields, NULLs written
    out."""
    return reports.select(key, encode_record(F.col(time_col)).alias("value"))


def ingest_statistics(polls: DataFrame) -> DataFrame:
    """Hourly audit of captured polls: attempts, failed polls (status not
    200, timeouts included), empty polls, states fetched and states kept.
    Per-poll counts are row expressions; one partially aggregated group-by
    per hour follows."""
    docs = payload_document(polls)
    states = F.try_variant_get(F.col("_doc"), "$.states", "array<variant>")
    ok = F.coalesce(F.col("http_status") == OK, F.lit(False))
    fetched = F.when(states.isNotNull(), F.size(states)).otherwise(F.lit(0))
    kept = F.when(states.isNotNull(), F.size(kept_vectors(states))).otherwise(F.lit(0))
    per_poll = docs.select(
        utc_hour_start(F.col("fetched_at")).alias("hour_start"),
        ok.alias("_ok"),
        (ok & ~F.coalesce(fetched >= 1, F.lit(False))).alias("_empty"),
        fetched.alias("_fetched"),
        kept.alias("_kept"),
    )
    return per_poll.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(~F.col("_ok")).alias("failed_polls"),
        F.count_if(F.col("_empty")).alias("empty_polls"),
        F.sum("_fetched").cast("long").alias("states_fetched"),
        F.sum("_kept").cast("long").alias("states_kept"),
    )


def feed_health(polls: DataFrame, window_seconds: int = HEALTH_WINDOW_SECONDS) -> DataFrame:
    """Feed health per tumbling window of ``fetched_at``: polls, healthy
    (200), rate-limited (429) and failed ones (anything else, timeouts
    included), the latest status (ties to the larger ``poll_id``) and
    whether it is healthy."""
    status = F.col("http_status")
    # max_by over one exact ordering key keeps this a hash aggregate.
    latest = F.max_by("http_status", ordering_key("fetched_at", "poll_id")).alias("_latest")
    start = floor_to_seconds(F.col("fetched_at"), window_seconds)
    out = polls.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(status == OK).alias("healthy"),
        F.count_if(status == RATE_LIMITED).alias("rate_limited"),
        F.count_if(F.coalesce(~status.isin(OK, RATE_LIMITED), F.lit(True))).alias("failed"),
        latest,
    )
    return out.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(window_seconds))).alias("window_end"),
        "polls", "healthy", "rate_limited", "failed",
        F.col("_latest").alias("last_status"),
        F.coalesce(F.col("_latest") == OK, F.lit(False)).alias("healthy_now"),
    )
