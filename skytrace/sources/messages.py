"""The live topic: reading, deduplicating and parsing messages.

In production the topic is read with the Kafka source; here and in tests a
landed copy of it (one row per delivered message) stands in, with the same
columns the Kafka source yields after casting: partition, offset, broker
timestamp, key and value text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.records import json_object, parse_message
from skytrace.functions.timeutil import parse_iso_utc
from skytrace.schemas import MESSAGE_SCHEMA

MESSAGE_ID = ["kafka_partition", "kafka_offset"]


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the live topic with the Kafka source (needs the
    spark-sql-kafka package on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(kafka_partition, kafka_offset)`` of a batch; streams take
    each id once where their rows are stored (``take_once``)."""
    # A replay repeats the whole row, so a distinct over all columns keeps
    # one copy per id; unlike a key-only dropDuplicates (which keeps first()
    # of the text columns) it runs as a hash aggregate with no buffers.
    return messages.distinct()


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """The ``keep`` columns and the 18 typed record fields of each message.
    Invalid JSON gives a row of NULL fields; nothing is dropped."""
    parsed = messages.select(*keep, parse_message(F.col("value")).alias("_m"))
    return parsed.select(*keep, *[F.col("_m")[f.name].alias(f.name) for f in MESSAGE_SCHEMA.fields])


def with_event_time(parsed: DataFrame, text: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add ``out``: the record's ISO-8601 timestamp text read as UTC."""
    return parsed.withColumn(out, parse_iso_utc(F.col(text)))


def is_corrupt(value: str = "value"):
    """True when the message text is not a well-formed JSON object."""
    return json_object(F.col(value)).isNull()
