"""The real-time path: live messages to appended serving rows.

Each message is parsed with the fixed record schema, its timestamp read as
UTC, then tagged with the airspace box and the rapid-descent alert.  The
stream is stateless, so a micro-batch plans as one stage; no row is filtered
unless corrupt messages are routed to their side table.  Replays in a landed
copy of the topic are left out where the rows are stored.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.operators.enrich import next_trigger, serving_rows
from skytrace.functions.timeutil import ts_literal
from skytrace.schemas import LIVE_MESSAGES
from skytrace.session import run_folder, use_utc
from skytrace.sources.messages import distinct_messages, is_corrupt, kafka_messages, parse_messages, with_event_time
from skytrace.sources.tables import read_table, stream_table
from skytrace.streaming.runner import (
    PRODUCTION_TRIGGER,
    REPLAY_TRIGGER,
    StreamPaths,
    append_once,
    append_to_files,
    drain,
    read_appended,
)

MESSAGE_KEYS = ("kafka_partition", "kafka_offset")


def serving_stream(
    messages: DataFrame,
    processed_at: Column | None = None,
    drop_corrupt: bool = False,
    deduplicate: bool = True,
) -> DataFrame:
    """Serving rows of a message stream (or batch): message id, the
    fourteen serving columns.  With ``drop_corrupt`` messages that are not
    JSON objects are left out (route them with :func:`corrupt_messages`).
    ``deduplicate`` removes replayed offsets of a batch."""
    msgs = distinct_messages(messages) if deduplicate else messages
    if drop_corrupt:
        msgs = msgs.where(~is_corrupt())
    parsed = with_event_time(parse_messages(msgs))
    return serving_rows(parsed, processed_at=processed_at, event_time="event_time", keep=MESSAGE_KEYS)


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """The messages whose value is not a JSON object, unchanged."""
    return messages.where(is_corrupt()).select("kafka_partition", "kafka_offset", "kafka_ts", "value")


SERVING_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("icao24", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("vertical_rate", T.DoubleType()),
        T.StructField("in_vietnam", T.BooleanType()),
        T.StructField("is_descending", T.BooleanType()),
        T.StructField("descent_rate", T.DoubleType()),
        T.StructField("descent_alert", T.BooleanType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

CORRUPT_SCHEMA = T.StructType([f for f in LIVE_MESSAGES.fields if f.name != "msg_key"])

REPORT_SERVING_SCHEMA = T.StructType(
    [T.StructField("report_id", T.LongType())] + SERVING_SCHEMA.fields[2:]
)


# The serving table is partitioned by the UTC hour of processing, so the
# dashboard's look-back reads touch one or two partitions.
PROCESSED_HOUR = "processed_hour"


def _hour_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd-HH")


def start_speed_layer(
    messages: DataFrame, paths: StreamPaths, trigger: dict | None = None, deduplicate: bool = True
):
    """Start the real-time job on a message stream (Kafka or landed files):
    serving rows appended to the Parquet serving table every 30 seconds by
    default.  The Kafka source never repeats an offset; with ``deduplicate``,
    for landed files, each offset is stored once."""

    def rows(new: DataFrame) -> DataFrame:
        return serving_stream(new, deduplicate=False).withColumn(PROCESSED_HOUR, _hour_label(F.col("processed_at")))

    if deduplicate:
        return append_once(messages, paths, rows, trigger, query_name="speed_layer")
    return append_to_files(rows(messages), paths, trigger, partition_by=(PROCESSED_HOUR,), query_name="speed_layer")


def run_from_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    root: str,
    max_offsets_per_trigger: int | None = None,
):
    """The production real-time job: subscribe to the live topic, append
    serving rows every 30 seconds under ``root`` (shared storage; output and
    checkpoint live side by side) and return the running query."""
    use_utc(spark)
    messages = kafka_messages(spark, bootstrap_servers, topic, max_offsets_per_trigger=max_offsets_per_trigger)
    return start_speed_layer(messages, StreamPaths.under(root, "serving"), PRODUCTION_TRIGGER, deduplicate=False)


def read_serving_table(
    spark: SparkSession, paths: StreamPaths, as_of: dt.datetime | None = None, lookback: dt.timedelta | None = None
) -> DataFrame:
    """The serving table; with ``as_of`` and ``lookback`` only rows processed
    in ``[as_of - lookback, as_of]``, pruned to their hour partitions."""
    schema = T.StructType([*SERVING_SCHEMA.fields, T.StructField(PROCESSED_HOUR, T.StringType())])
    table = read_appended(spark, paths, schema)
    if as_of is not None and lookback is not None:
        end = as_of.astimezone(dt.timezone.utc)
        start = end - lookback
        hours = F.col(PROCESSED_HOUR).between(f"{start:%Y-%m-%d-%H}", f"{end:%Y-%m-%d-%H}")
        table = table.where(hours & F.col("processed_at").between(ts_literal(start), ts_literal(end)))
    return table.drop(PROCESSED_HOUR)


def speed_layer_stream(
    spark: SparkSession, data_dir: str, paths: StreamPaths | None = None, trigger: dict | None = None
) -> DataFrame:
    """Run the real-time job over the landed topic until it is drained and
    return the serving table: one row per distinct message."""
    use_utc(spark)
    paths = paths or StreamPaths.fresh(spark, "speed-layer", "serving")
    drain(start_speed_layer(stream_table(spark, data_dir, "live_messages"), paths, trigger or REPLAY_TRIGGER))
    return read_serving_table(spark, paths)


def message_stream_scan(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Read the landed topic as a stream, each message once, and return
    what the stream delivered."""
    use_utc(spark)
    paths = paths or StreamPaths.fresh(spark, "message-scan", "messages")
    drain(append_once(stream_table(spark, data_dir, "live_messages"), paths, lambda new: new, REPLAY_TRIGGER))
    return read_appended(spark, paths, LIVE_MESSAGES)


def corrupt_message_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the serving stream with corrupt messages routed to a side table
    (two queries on one source, each with its own checkpoint) and return
    the side table."""
    use_utc(spark)
    root = root or run_folder(spark, "quarantine")
    side, main = StreamPaths.under(root, "corrupt"), StreamPaths.under(root, "serving")
    source = stream_table(spark, data_dir, "live_messages")
    quarantine = append_once(source, side, corrupt_messages, REPLAY_TRIGGER)
    serving = append_once(source, main, lambda new: serving_stream(new, drop_corrupt=True, deduplicate=False), REPLAY_TRIGGER)
    drain(quarantine)
    drain(serving)
    return read_appended(spark, side, CORRUPT_SCHEMA)


def serving_sink(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replay stored reports, each processed by the trigger after its poll,
    into the serving table as a stream.  Rows arrive in files by processing
    time.  The stream stops when the earlier half is stored, goes on from its
    checkpoint when the rest has arrived, and the table is read back."""
    use_utc(spark)
    root = root or run_folder(spark, "serving-sink")
    arrivals, paths = posixpath.join(root, "arrivals"), StreamPaths.under(root, "serving")
    rows = serving_rows(read_table(spark, data_dir, "position_reports"), processed_at=next_trigger(F.col("poll_time")))
    second = F.unix_seconds("processed_at")
    middle = rows.agg(F.percentile_approx(second, 0.5)).first()[0]
    earlier = F.coalesce(second <= F.lit(middle), F.lit(False))
    for half in (earlier, ~earlier):
        rows.where(half).repartitionByRange("processed_at").write.mode("append").parquet(arrivals)
        arriving = spark.readStream.schema(REPORT_SERVING_SCHEMA).option(
            "maxFilesPerTrigger", spark.sparkContext.defaultParallelism
        )
        drain(append_to_files(arriving.parquet(arrivals), paths, REPLAY_TRIGGER))
    return read_appended(spark, paths, REPORT_SERVING_SCHEMA)
