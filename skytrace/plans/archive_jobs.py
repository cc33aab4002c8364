"""Jobs that write the archive: raw payloads, record envelopes, and the
compacted columnar copy of the raw archive; and the topic publisher.

Object keys follow ``YYYY/MM/DD/HH/flights_MMSS.json`` from the capture
time in UTC.  When two polls map to one key the later capture (then the
larger poll id) wins, as an overwrite of the object would.  Stored tables
are partitioned by run and folder: repeating a run replaces what it stored,
and other runs' objects stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.geo import z_order
from skytrace.functions.records import encode_record
from skytrace.functions.timeutil import iso_utc_text
from skytrace.operators.enrich import filter_region
from skytrace.operators.sequence import ordering_key
from skytrace.functions.text import normalize_callsign
from skytrace.plans.store import TableStore
from skytrace.schemas import STATE_FIELD_NAMES, STATE_FIELDS
from skytrace.session import run_folder, use_utc
from skytrace.settings import REGION_BOX, Box
from skytrace.sources import archive, captures
from skytrace.sources.tables import read_table


def object_key(ts: Column) -> Column:
    """The archive key of a poll captured at ``ts`` (session in UTC)."""
    return F.date_format(ts, "yyyy/MM/dd/HH/'flights_'mmss'.json'")


def _folders(ts: Column) -> list[Column]:
    return [
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"),
        F.date_format(ts, "HH").alias("hour"),
    ]


def run_label(polls: DataFrame) -> str:
    """A name for a run that depends on its polls alone: repeating the run
    replaces its own folder, and another run leaves it as it is."""
    seen = polls.agg(F.count(F.lit(1)), F.sum(F.xxhash64("poll_id").cast("decimal(38,0)"))).first()
    return f"{seen[0]}-{seen[1] or 0}"


def latest_objects(stored: DataFrame) -> DataFrame:
    """One stored row per ``object_key``: that of the latest capture, then of
    the larger poll id, as overwriting the object would leave.  Chosen by a
    hash aggregate over the keys; a poll stored by two runs counts once."""
    order = ordering_key("fetched_at", "poll_id")
    winners = stored.groupBy("object_key", "poll_id").agg(F.max(order).alias("o"), F.min("run").alias("run"))
    last = winners.groupBy("object_key").agg(F.max_by(F.struct("poll_id", "run"), "o").alias("w"))
    return stored.join(last.select("object_key", "w.poll_id", "w.run"), ["object_key", "poll_id", "run"], "left_semi")


RAW_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("run", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.StringType()),
    ]
)


FOLDERS = ("run", "year", "month", "day", "hour")


def write_raw_archive(polls: DataFrame, store: TableStore, table: str = "raw") -> None:
    """Store each non-empty payload unchanged under its hour folder, beside
    what other runs stored."""
    docs = captures.payload_document(polls)
    states = F.try_variant_get(F.col("_doc"), "$.states", "array<variant>")
    kept = docs.where(F.col("_doc").isNotNull() & F.coalesce(F.size(states) >= 1, F.lit(False)))
    rows = kept.select(
        object_key(F.col("fetched_at")).alias("object_key"), "poll_id", F.col("payload").alias("body"), "fetched_at",
        F.lit(run_label(polls)).alias("run"), *_folders(F.col("fetched_at")),
    )
    store.replace_partitions(rows, table, FOLDERS)


def record_envelopes(polls: DataFrame) -> DataFrame:
    """Per poll with at least one decoded state: the records-envelope JSON
    ``{"states": [...]}`` with every record's fields (NULLs written out) in
    state order, built per row without a shuffle."""
    docs = captures.payload_document(polls).where(F.col("_doc").isNotNull())

    def record(s: Column) -> Column:
        r = s["r"]
        fields = {name: r[name] for name in STATE_FIELD_NAMES}
        fields["callsign"] = normalize_callsign(r["callsign"])
        return encode_record(None, fields, timestamp_text=F.col("_ts_text"))

    decoded = captures.decoded_vectors(captures.kept_vectors(captures.payload_states()))
    docs = docs.withColumn("_ts_text", iso_utc_text(F.col("fetched_at")))
    texts = F.transform(decoded, record)
    body = F.concat(F.lit('{"states": ['), F.array_join(texts, ", "), F.lit("]}"))
    return docs.where(F.size(texts) > 0).select(
        object_key(F.col("fetched_at")).alias("object_key"), "fetched_at", "poll_id",
        body.alias("body"), F.size(texts).alias("n_states"),
    )


def write_record_archive(polls: DataFrame, store: TableStore, table: str = "records") -> None:
    """Store each poll's records envelope, beside what other runs stored."""
    rows = record_envelopes(polls).select(
        "object_key", "poll_id", "n_states", "body", "fetched_at",
        F.lit(run_label(polls)).alias("run"), *_folders(F.col("fetched_at")),
    )
    store.replace_partitions(rows, table, FOLDERS)


def archive_write_raw(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Archive the captured payloads and read the stored objects back."""
    use_utc(spark)
    store = store or TableStore(spark, run_folder(spark, "archive"))
    write_raw_archive(read_table(spark, data_dir, "poll_captures"), store)
    return latest_objects(store.read("raw", RAW_SCHEMA)).select("object_key", "poll_id", "body")


RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("n_states", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("run", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.StringType()),
    ]
)


def archive_write_records(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Archive each poll's decoded records as a records envelope and read
    the stored objects back (key, poll, number of records)."""
    use_utc(spark)
    store = store or TableStore(spark, run_folder(spark, "archive"))
    write_record_archive(read_table(spark, data_dir, "poll_captures"), store)
    return latest_objects(store.read("records", RECORDS_SCHEMA)).select("object_key", "poll_id", "n_states")


COMPACT_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("state_index", T.IntegerType()),
        T.StructField("snapshot_time", T.TimestampType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in STATE_FIELDS]
    + [T.StructField("folder_date", T.DateType()), T.StructField("folder_hour", T.IntegerType())]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("folder_date", T.DateType()),
    ]
)


def compact(objects: DataFrame, store: TableStore, day: dt.date | None = None) -> None:
    """Rewrite raw objects (of ``day``'s folders, or all) as typed Parquet
    partitioned by folder date and hour, and list unreadable objects in the
    ``quarantine`` table.  Each folder hour gets a few large files, sorted
    along a space-filling curve: a row group holds one part of the map, so reads
    of a region skip most of them.  A rerun for a day replaces that day as a
    whole and nothing else."""
    selected = archive.select_day(objects, day) if day else objects
    place = z_order(F.col("latitude"), F.col("longitude"))
    decoded = archive.decode_archive(selected).withColumn("place", place)
    order = ("folder_date", "folder_hour", "place", "object_key")
    laid_out = decoded.repartitionByRange(*order).sortWithinPartitions(*order, "state_index")
    rows = laid_out.select(*COMPACT_SCHEMA.fieldNames())
    if day:
        store.replace_folder(rows, "positions", "folder_date", day, ["folder_hour"])
    else:
        store.replace_folder(rows, "positions", partition_by=["folder_date", "folder_hour"])
    quarantine_archive(selected, store, day)


def regional_positions(store: TableStore, box: Box = REGION_BOX) -> DataFrame:
    """The compacted positions inside ``box``."""
    return filter_region(store.read("positions", COMPACT_SCHEMA), box)


def compact_archive(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Compact the whole landed archive and read the columnar table back."""
    use_utc(spark)
    store = store or TableStore(spark, run_folder(spark, "compacted"))
    compact(read_table(spark, data_dir, "archive_objects"), store)
    out = store.read("positions", COMPACT_SCHEMA)
    return out.select(
        "object_key", "state_index", "folder_date", "folder_hour", "snapshot_time", *STATE_FIELD_NAMES
    )


# --- publishing -------------------------------------------------------------------

TOPIC_PARTITIONS = 3

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("state_index", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("partition", T.IntegerType()),
    ]
)


def topic_messages(decoded: DataFrame) -> DataFrame:
    """Live-topic messages of decoded states: keyed by aircraft, value the
    JSON record with the capture time as its timestamp."""
    return decoded.select(
        "poll_id", "state_index", F.col("icao24").alias("msg_key"),
        encode_record(F.col("timestamp")).alias("value"),
    )


def kafka_write(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish with the Kafka sink (needs the spark-sql-kafka package):
    every write acknowledged by all replicas; the key picks the partition,
    so one aircraft's messages stay in order on one partition."""
    (
        messages.select(F.col("msg_key").alias("key"), "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("topic", topic)
        .save()
    )


def landed_topic_write(
    messages: DataFrame, store: TableStore, run: str, table: str = "topic", partitions: int = TOPIC_PARTITIONS
) -> None:
    """Publish into a landed copy of the topic (Parquet by partition): the
    partition is a hash of the key, as the broker's partitioner does, so
    one aircraft's messages share a partition.  Repeating a run replaces what
    it published; other runs' messages stay."""
    key = F.coalesce(F.col("msg_key"), F.concat_ws(":", F.col("poll_id").cast("string"), F.col("state_index").cast("string")))
    part = F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
    placed = messages.withColumn("run", F.lit(run)).withColumn("partition", part)
    store.replace_partitions(placed, table, ["run", "partition"])


def message_publish(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish one message per decoded state of the captured polls and
    read the topic back."""
    use_utc(spark)
    store = store or TableStore(spark, run_folder(spark, "topic"))
    polls = read_table(spark, data_dir, "poll_captures")
    landed_topic_write(topic_messages(captures.decode_states(polls)), store, run_label(polls))
    return store.read("topic", TOPIC_SCHEMA).select("poll_id", "state_index", "msg_key", "value")


def quarantine_archive(objects: DataFrame, store: TableStore, day: dt.date | None = None) -> None:
    """Record unreadable objects in the ``quarantine`` side table, one
    partition per folder date, replacing what earlier runs recorded for
    those dates."""
    bad = archive.archive_quarantine(objects)
    rows = bad.select(*QUARANTINE_SCHEMA.fieldNames())
    if day:
        store.replace_folder(rows, "quarantine", "folder_date", day)
    else:
        store.replace_folder(rows, "quarantine", partition_by=["folder_date"])


def archive_quarantine(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Set unreadable archive objects aside in the side table and read it
    back; readable objects are left to the readers unchanged."""
    use_utc(spark)
    store = store or TableStore(spark, run_folder(spark, "quarantine"))
    quarantine_archive(read_table(spark, data_dir, "archive_objects"), store)
    return store.read("quarantine", QUARANTINE_SCHEMA).select("object_key", "folder_date", "size_bytes", "last_modified")


def compact_files(spark: SparkSession, archive_root: str, day: dt.date, store_root: str) -> None:
    """Compact one day's archive files into the columnar table at
    ``store_root``, replacing that day's partitions only."""
    use_utc(spark)
    compact(archive.read_archive_files(spark, archive_root, day), TableStore(spark, store_root), day)
