"""Lost contact with aircraft flying inside the monitored box.

The stream stores the positions that count, each message once, and carries the
last one of every aircraft from one micro-batch to the next.  When the broker's
clock has passed a position by the silence limit, an alert row is stored, once,
while the aircraft is still silent.  The list of losses is put together on
reading: late messages can fill a silence, and later ones end it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.timeutil import ts_literal
from skytrace.operators.enrich import tag_geofence
from skytrace.operators.sequence import with_previous
from skytrace.session import use_utc
from skytrace.settings import DEFAULT_DESCENT, utc
from skytrace.sources.messages import parse_messages, with_event_time
from skytrace.sources.tables import stream_table
from skytrace.streaming.runner import REPLAY_TRIGGER, StreamPaths, drain, read_appended, take_once

SILENCE_SECONDS = 300
AS_OF = utc(2026, 3, 16, 2)

CONTACT_SCHEMA = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("is_alert", T.BooleanType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("watched", T.BooleanType()),
    ]
)


def positions(messages: DataFrame) -> DataFrame:
    """Complete positions; ``watched`` ones are airborne inside the box, above
    the altitude where landings begin."""
    timed = with_event_time(parse_messages(messages, keep=("kafka_partition", "kafka_offset", "kafka_ts")))
    whole = timed.dropna(subset=["icao24", "event_time", "on_ground", "longitude", "latitude", "baro_altitude"])
    watched = ~F.col("on_ground") & (F.col("baro_altitude") > DEFAULT_DESCENT.landing_altitude) & F.col("in_vietnam")
    rows = tag_geofence(whole).withColumn("icao24", F.lower("icao24")).withColumn("altitude", F.col("baro_altitude"))
    return rows.withColumn("watched", watched).withColumn("is_alert", F.lit(False)).select(*CONTACT_SCHEMA.fieldNames())


def last_contacts(rows: DataFrame, carried: DataFrame | None, keys: tuple[str, ...] = ("icao24",)) -> DataFrame:
    """The last position per aircraft; ``is_alert`` if it was alerted of."""
    every = rows if carried is None else rows.unionByName(carried)
    values = [name for name in CONTACT_SCHEMA.fieldNames() if name not in keys]
    last = every.groupBy(*keys).agg(F.max(F.struct(*values)).alias("last"))
    return last.select(*keys, "last.*").select(*CONTACT_SCHEMA.fieldNames())


def _silent(since: Column, until: Column) -> Column:
    return F.unix_micros(until) - F.unix_micros(since) > SILENCE_SECONDS * 1_000_000


def with_alerts(messages: DataFrame, carried: DataFrame | None, newest: dt.datetime | None) -> DataFrame:
    """The new positions, and an alert for each watched aircraft that has been
    silent until ``newest`` and was not alerted of before."""
    new = positions(messages)
    if newest is None:
        return new
    now = ts_literal(newest.astimezone(dt.timezone.utc))
    last = last_contacts(new, carried)
    alerts = last.where(F.col("watched") & ~F.col("is_alert") & _silent(F.col("event_time"), now))
    return new.unionByName(alerts.withColumn("is_alert", F.lit(True)))


def losses(rows: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per silence longer than the limit after a watched position, up to
    ``as_of``: the position, and when the aircraft was found again."""
    known = rows.where(~F.col("is_alert") & (F.col("event_time") <= ts_literal(as_of)))
    each = last_contacts(known, None, keys=("icao24", "event_time"))
    seen = ("callsign", "latitude", "longitude", "altitude")
    found = with_previous(each, "icao24", ["event_time"], [*seen, "watched"])
    ended = found.where(F.col("prev_watched") & _silent(F.col("prev_event_time"), F.col("event_time"))).select(
        "icao24", F.col("prev_event_time").alias("last_seen"), *(F.col(f"prev_{c}").alias(c) for c in seen), F.col("event_time").alias("found_again")
    )
    missing = last_contacts(each, None).where(F.col("watched") & _silent(F.col("event_time"), ts_literal(as_of))).select(
        "icao24", F.col("event_time").alias("last_seen"), *seen, F.lit(None).cast("timestamp").alias("found_again")
    )
    return ended.unionByName(missing)


def stream_contacts(spark: SparkSession, data_dir: str, paths: StreamPaths) -> DataFrame:
    """Stream the landed topic to the end and return positions and alerts."""
    use_utc(spark)
    messages = stream_table(spark, data_dir, "live_messages")
    drain(take_once(messages, paths, with_alerts, last_contacts, REPLAY_TRIGGER, "lost_contact"))
    return read_appended(spark, paths, CONTACT_SCHEMA)


def lost_contact_alerts(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Every loss of contact in the landed topic, streamed to the end."""
    return losses(stream_contacts(spark, data_dir, paths or StreamPaths.fresh(spark, "lost-contact", "positions")))
