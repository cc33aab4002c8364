"""Filling holes in the live topic from the archive.

After an outage, the archive holds polls whose states never reached the topic.
The job compares the two and publishes what is missing; it needs not know when
the outage was, and a second run finds nothing to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.plans.archive_jobs import RAW_SCHEMA, TOPIC_SCHEMA, landed_topic_write, latest_objects, object_key, topic_messages
from skytrace.plans.store import TableStore
from skytrace.schemas import STATE_FIELD_NAMES
from skytrace.session import use_utc
from skytrace.sources.captures import decode_states
from skytrace.sources.messages import parse_messages, with_event_time


def _state() -> Column:
    """All fields of a state as one text, in which NULL equals NULL."""
    return F.to_json(F.struct(*STATE_FIELD_NAMES), {"ignoreNullFields": "false"})


def missing_messages(objects: DataFrame, topic: DataFrame) -> DataFrame:
    """One message for each archived state (``object_key``, ``poll_id``,
    ``body``) that no message of ``topic`` (``value``) carries, stamped with the
    time in the object's key.  Publish them with ``kafka_write``."""
    captured = F.to_timestamp("object_key", "yyyy/MM/dd/HH/'flights_'mmss'.json'")
    polls = objects.select("poll_id", captured.alias("fetched_at"), F.lit(200).alias("http_status"), F.col("body").alias("payload"))
    published = parse_messages(topic, keep=()).select(_state().alias("state")).distinct()
    archived = decode_states(polls).withColumn("state", _state())
    return topic_messages(archived.join(published, "state", "left_anti"))


def recover_topic(archive: TableStore, topic: TableStore) -> DataFrame:
    """Publish what the landed topic lacks and return it: ``object_key``,
    ``state_index``, ``msg_key``, ``event_time`` and ``value``."""
    use_utc(archive.spark)
    run = f"recovery-{uuid.uuid4().hex}"
    missing = missing_messages(latest_objects(archive.read("raw", RAW_SCHEMA)), topic.read("topic", TOPIC_SCHEMA))
    landed_topic_write(missing, topic, run)
    published = topic.read("topic", TOPIC_SCHEMA).where(F.col("run") == run)
    timed = with_event_time(parse_messages(published, keep=("state_index", "msg_key", "value")))
    return timed.select(object_key(F.col("event_time")).alias("object_key"), "state_index", "msg_key", "event_time", "value")
