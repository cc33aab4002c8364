"""The collector job as a stream: captured polls to live-topic messages
and to the raw archive.

Per poll the saved page is preferred when it yields aircraft rows, else
the API payload's decoded states.  Both branches are built per row with
array functions, so publishing needs no shuffle.  The two sinks are
separate streaming queries on the same source, each with its own
checkpoint: one failing does not stop the other, and a restart resumes
each from its own committed batches, so nothing is published or archived
twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skytrace.functions.records import encode_record
from skytrace.functions.text import normalize_callsign
from skytrace.operators.enrich import serving_rows
from skytrace.plans.archive_jobs import RAW_SCHEMA, latest_objects, object_key
from skytrace.schemas import STATE_FIELDS
from skytrace.session import run_folder, use_utc
from skytrace.sources import captures
from skytrace.sources.messages import parse_messages, with_event_time
from skytrace.sources.tables import stream_table
from skytrace.streaming.runner import (
    PRODUCTION_TRIGGER,
    REPLAY_TRIGGER,
    StreamPaths,
    append_to_files,
    drain,
    read_appended,
)
from skytrace.streaming.speed_layer import SERVING_SCHEMA

log = logging.getLogger(__name__)


def _api_state(s: Column) -> Column:
    r = s["r"]
    fields = [r[name].alias(name) for name, _ in STATE_FIELDS]
    fields[1] = normalize_callsign(r["callsign"]).alias("callsign")
    return F.struct(s["state_index"].alias("state_index"), *fields)


def _page_state(row: Column, capture_seconds: Column) -> Column:
    """A page row as a state record: the altitude fills both altitude
    fields, both times are the capture time, flags are false, the position
    source is 0 and the rest is NULL."""
    values = {
        "icao24": row["icao24"],
        "callsign": row["callsign"],
        "origin_country": row["origin_country"],
        "time_position": capture_seconds,
        "last_contact": capture_seconds,
        "longitude": row["longitude"],
        "latitude": row["latitude"],
        "baro_altitude": row["altitude"],
        "on_ground": F.lit(False),
        "geo_altitude": row["altitude"],
        "spi": F.lit(False),
        "position_source": F.lit(0),
    }
    fields = [values.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in STATE_FIELDS]
    return F.struct(row["row_index"].alias("state_index"), *fields)


def fanout_messages(polls: DataFrame) -> DataFrame:
    """One message per chosen state of each poll, with its key and text."""
    # Polls without states explode into nothing; a filter would parse them twice.
    sourced = captures.with_state_sources(polls)
    capture_seconds = F.unix_seconds(F.col("fetched_at"))
    states = F.when(
        F.col("source") == "html", F.transform("_page_rows", lambda r: _page_state(r, capture_seconds))
    ).otherwise(F.transform(captures.decoded_vectors(F.col("_api_vectors")), _api_state))
    exploded = sourced.select("poll_id", "source", "fetched_at", F.explode(states).alias("s")).select(
        "poll_id", "source", "fetched_at", "s.*"
    )
    return exploded.select(
        "poll_id", "source", "state_index", "icao24", "callsign", "origin_country",
        "longitude", "latitude", "baro_altitude",
        F.col("fetched_at").alias("event_time"),
        F.col("icao24").alias("msg_key"),
        encode_record(F.col("fetched_at")).alias("value"),
    )


def raw_archive_rows(polls: DataFrame) -> DataFrame:
    """Non-empty API payloads as archive objects under their hour folder."""
    docs = captures.payload_document(polls)
    states = F.try_variant_get(F.col("_doc"), "$.states", "array<variant>")
    kept = docs.where(F.col("_doc").isNotNull() & F.coalesce(F.size(states) >= 1, F.lit(False)))
    ts = F.col("fetched_at")
    return kept.select(
        object_key(ts).alias("object_key"), "poll_id", "fetched_at", F.col("payload").alias("body"),
        F.date_format(ts, "yyyy").alias("year"), F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"), F.date_format(ts, "HH").alias("hour"), F.lit("stream").alias("run"),
    )


def collected_objects(spark: SparkSession, root: str) -> DataFrame:
    """The raw archive that :func:`ingest_fanout` keeps under ``root``; of two
    polls with one key the later capture counts."""
    return latest_objects(read_appended(spark, StreamPaths.under(root, "archive"), RAW_SCHEMA))


MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("state_index", T.IntegerType()),
        T.StructField("icao24", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("baro_altitude", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def ingest_fanout(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the collector stream over the landed captures until drained and
    return the published messages.  Errors of either sink are raised after
    both queries have finished."""
    use_utc(spark)
    root = root or run_folder(spark, "ingest-fanout")
    topic = StreamPaths.under(root, "topic")
    raw = StreamPaths.under(root, "archive")
    polls = stream_table(spark, data_dir, "poll_captures")
    queries = [
        append_to_files(fanout_messages(polls), topic, REPLAY_TRIGGER),
        append_to_files(raw_archive_rows(polls), raw, REPLAY_TRIGGER, partition_by=("year", "month", "day", "hour")),
    ]
    errors = []
    for query in queries:
        try:
            drain(query)
        except Exception as err:  # each sink fails alone; report both
            log.error("collector sink %s failed: %s", query.name or query.id, err)
            errors.append(err)
    if errors:
        raise errors[0]
    return read_appended(spark, topic, MESSAGE_SCHEMA).drop("msg_key", "value")


TOPIC_SCHEMA = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name in ("poll_id", "state_index", "msg_key", "value")])

PUBLISHED_SERVING_SCHEMA = T.StructType(SERVING_SCHEMA.fields[2:])


def publish_to_kafka(polls: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Start the collector stream into the live topic (needs the
    spark-sql-kafka package): keyed by aircraft, every write acknowledged by
    all replicas."""
    messages = fanout_messages(polls).select(F.col("msg_key").alias("key"), "value")
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(**PRODUCTION_TRIGGER)
        .start()
    )


def collect_to_serving(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole hot path: one stream publishes the captured polls to a landed
    topic, another turns that topic's messages into serving rows.  Each file
    sink commits a micro-batch once, so both go on where they stopped when
    called again with the same ``root``."""
    use_utc(spark)
    root = root or run_folder(spark, "collect-to-serving")
    topic, serving = StreamPaths.under(root, "topic"), StreamPaths.under(root, "serving")
    polls = stream_table(spark, data_dir, "poll_captures")
    drain(append_to_files(fanout_messages(polls).select(*TOPIC_SCHEMA.fieldNames()), topic, REPLAY_TRIGGER))
    published = spark.readStream.schema(TOPIC_SCHEMA).parquet(topic.output)
    parsed = with_event_time(parse_messages(published, keep=()))
    drain(append_to_files(serving_rows(parsed, event_time="event_time", keep=()), serving, REPLAY_TRIGGER))
    return read_appended(spark, serving, PUBLISHED_SERVING_SCHEMA)
