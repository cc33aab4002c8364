"""Per-aircraft results on the live stream: the latest position, and the
altitude change since the previous report.

Latest positions are a keyed ``max`` over an ordering struct in update
mode: state is one row per aircraft, and arrival order does not matter.

Altitude changes wait in a reorder buffer: a message is settled once the
broker's clock is :data:`REORDER_SECONDS` past it.  Messages not yet settled and
each aircraft's last settled one are carried from one micro-batch to the next.
So messages that are late by less than the buffer give exactly the batch
result; later ones get a NULL change instead of rewriting history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.timeutil import ts_literal
from skytrace.session import use_utc
from skytrace.sources.messages import distinct_messages, parse_messages, with_event_time
from skytrace.sources.tables import stream_table
from skytrace.streaming.runner import REPLAY_TRIGGER, StreamPaths, carried_rows, drain, read_appended, read_latest, take_once, update_to_log

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("baro_altitude", T.DoubleType()),
        T.StructField("velocity", T.DoubleType()),
    ]
)


def latest_positions(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """The latest positioned message per aircraft: greatest event time,
    then broker time, partition and offset.  A replayed copy cannot change
    the maximum, so ``deduplicate=False`` (no replay state) gives the same
    result on any source."""
    msgs = distinct_messages(messages) if deduplicate else messages
    parsed = with_event_time(parse_messages(msgs, keep=("kafka_partition", "kafka_offset", "kafka_ts")))
    usable = parsed.where(
        F.col("icao24").isNotNull() & F.col("event_time").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    latest = F.max(
        F.struct(
            "event_time", "kafka_ts", "kafka_partition", "kafka_offset",
            "callsign", "latitude", "longitude", "baro_altitude", "velocity",
        )
    ).alias("m")
    return usable.groupBy("icao24").agg(latest).select(
        "icao24", "m.event_time", "m.callsign", "m.latitude", "m.longitude", "m.baro_altitude", "m.velocity"
    )


def latest_positions_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Keep the latest position per aircraft from the landed topic and
    return the table once the stream is drained."""
    use_utc(spark)
    paths = paths or StreamPaths.fresh(spark, "latest-positions", "latest")
    latest = latest_positions(stream_table(spark, data_dir, "live_messages"), deduplicate=False)
    drain(update_to_log(latest, paths, ["icao24"], REPLAY_TRIGGER))
    return read_latest(spark, paths, LATEST_SCHEMA, ["icao24"])


# --- altitude changes -----------------------------------------------------------

ALTITUDE_OUT = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("icao24", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("prev_event_time", T.TimestampType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("altitude_delta", T.DoubleType()),
        T.StructField("altitude_rate", T.DoubleType()),
    ]
)
# What the stream keeps of a message besides its result.
BUFFERED = T.StructType(
    [
        *ALTITUDE_OUT.fields,
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("baro_altitude", T.DoubleType()),
        T.StructField("settled", T.BooleanType()),
    ]
)
_ORDER = ("event_time", "kafka_ts", "kafka_partition", "kafka_offset")
_MESSAGE = (*_ORDER, "icao24", "baro_altitude")
MAX_GAP_SECONDS = 300
REORDER_SECONDS = 600
# Files of one micro-batch, which bounds the rows an aircraft has in it.
FILES_PER_BATCH = 8


def altitude_changes(messages: DataFrame, carried: DataFrame | None, newest: dt.datetime | None) -> DataFrame:
    """Per new or waiting message with an aircraft, event time and altitude:
    the change and rate since the aircraft's previous report (NULL after a gap
    over five minutes).  Rows not yet ``settled`` are preliminary."""
    parsed = with_event_time(parse_messages(messages, keep=("kafka_partition", "kafka_offset", "kafka_ts")))
    new = parsed.dropna(subset=["icao24", "event_time", "baro_altitude"]).select(*_MESSAGE, F.lit(False).alias("settled"))
    rows = new if carried is None else new.unionByName(carried.select(*_MESSAGE, "settled"))
    order = F.struct(*_ORDER)
    settled_until = F.max(F.when(F.col("settled"), order)).over(Window.partitionBy("icao24"))
    rows = rows.withColumn("late", F.coalesce(order < settled_until, F.lit(False)))
    track = Window.partitionBy("icao24", "late").orderBy(*_ORDER)
    before = F.when(~F.col("late"), F.lag(F.struct("event_time", "baro_altitude")).over(track))
    rows = rows.withColumn("before", before).withColumn("prev_event_time", F.col("before.event_time"))
    micros = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    usable = (F.col("seconds") > 0) & (F.col("seconds") <= MAX_GAP_SECONDS)
    delta = F.when(usable, F.col("baro_altitude") - F.col("before.baro_altitude"))
    rows = rows.where(~F.col("settled")).withColumn("seconds", F.floor(micros / 1_000_000).cast("long"))
    rows = rows.withColumn("altitude_delta", delta).withColumn("altitude_rate", F.col("altitude_delta") / F.col("seconds"))
    over = F.lit(False)
    if newest is not None:
        over = F.col("event_time") <= ts_literal(newest.astimezone(dt.timezone.utc) - dt.timedelta(seconds=REORDER_SECONDS))
    return rows.withColumn("settled", F.col("late") | over).select(*BUFFERED.fieldNames())


def waiting_messages(stored: DataFrame, carried: DataFrame | None) -> DataFrame:
    """What the next micro-batch needs: messages not yet settled, and the last
    settled one of each aircraft."""
    settled = stored.where("settled")
    if carried is not None:
        settled = settled.unionByName(carried.where("settled"))
    values = [name for name in BUFFERED.fieldNames() if name not in (*_ORDER, "icao24")]
    last = settled.groupBy("icao24").agg(F.max(F.struct(*_ORDER, *values)).alias("last")).select("icao24", "last.*")
    return stored.where(~F.col("settled")).unionByName(last)


def altitude_delta_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Altitude changes of the landed topic, streamed to the end: the settled
    ones, and preliminary ones of the messages still in the buffer."""
    use_utc(spark)
    paths = paths or StreamPaths.fresh(spark, "altitude-stream", "deltas")
    messages = stream_table(spark, data_dir, "live_messages", FILES_PER_BATCH)
    drain(take_once(messages, paths, altitude_changes, waiting_messages, REPLAY_TRIGGER, "altitude_changes"))
    changes = read_appended(spark, paths, BUFFERED).where("settled")
    waiting = carried_rows(spark, paths)
    if waiting is not None:
        changes = changes.unionByName(waiting.where(~F.col("settled")))
    return changes.select(*ALTITUDE_OUT.fieldNames())
