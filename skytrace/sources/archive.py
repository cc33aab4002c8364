"""The raw snapshot archive: one JSON object per poll under
``YYYY/MM/DD/HH/flights_MMSS.json``, with or without a node folder before it.

Two envelopes share the folders: positional ``{"time": ..., "states":
[[17 slots], ...]}`` and records ``{"states": [{"timestamp": ..., ...}]}``.
Folders come from the write time, so a day's folder can hold polls of the
day before.  Objects that are not JSON objects are set aside (quarantined),
never read as empty.

The archive is handled as a table of ``(object_key, size_bytes,
last_modified, body)``: either the landed ``archive_objects`` table or the
files themselves via :func:`read_archive_files`.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.records import as_vector, decode_element, has_field, json_object, variant_array
from skytrace.functions.timeutil import parse_iso_utc
from skytrace.schemas import ARCHIVE_OBJECTS, MESSAGE_SCHEMA, STATE_FIELD_NAMES
from skytrace.sources.captures import typed_field

# [<node>/]YYYY/MM/DD/HH/<file>: the folders after the node folder, if any.
NODE = r"^(?:[^/]+/)?"
KEY_PATTERN = NODE + r"([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/"


def folder_date(key: Column) -> Column:
    """The date of a key's YYYY/MM/DD folders; NULL when the key has none."""
    text = F.concat_ws(
        "-", *[F.regexp_extract(key, KEY_PATTERN, i) for i in (1, 2, 3)]
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def folder_hour(key: Column) -> Column:
    return F.regexp_extract(key, KEY_PATTERN, 4).try_cast("int")


def day_key_pattern(day: dt.date) -> str:
    """A regular expression matching the keys of one day's folders."""
    return rf"{NODE}{day:%Y/%m/%d}/"


def read_archive_files(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The archive's objects read from files under ``root`` as
    ``(object_key, size_bytes, last_modified, body)``.  With ``day`` only
    that day's folders are listed.  A missing folder gives an empty frame;
    any other read error is raised."""
    folders = posixpath.join(f"{day:%Y/%m/%d}" if day else "[0-9]*/[0-9]*/[0-9]*", "*", "*.json")
    with_node = _files(spark, posixpath.join(root, "*", folders), levels=6)
    return _files(spark, posixpath.join(root, folders), levels=5).unionByName(with_node)


def _files(spark: SparkSession, pattern: str, levels: int) -> DataFrame:
    """The files of a pattern, keyed by the last ``levels`` parts of their path."""
    try:
        files = spark.read.format("binaryFile").load(pattern)
    except AnalysisException as err:
        if (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return spark.createDataFrame([], ARCHIVE_OBJECTS)
        raise
    return files.select(
        F.substring_index("path", "/", -levels).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.col("content").cast("string").alias("body"),
    )


def select_day(objects: DataFrame, day: dt.date) -> DataFrame:
    """Objects in one day's folders (any node, any hour)."""
    return objects.where(F.col("object_key").rlike(day_key_pattern(day)))


def with_document(objects: DataFrame) -> DataFrame:
    """Add ``_doc`` (the body as VARIANT when it is a JSON object, else
    NULL), ``_positional`` (the object has a ``time`` field) and
    ``_states`` (its ``states`` array, NULL when missing or not an array)."""
    doc = objects.withColumn("_doc", json_object(F.col("body")))
    return doc.withColumn("_positional", has_field(F.col("_doc"), "$.time")).withColumn(
        "_states", variant_array(F.col("_doc"), "$.states")
    )


def archive_day_scan(objects: DataFrame, day: dt.date | None = None) -> DataFrame:
    """One row per object (of ``day``'s folders when given): whether it is
    readable, its envelope, its ``time`` and the number of states."""
    rows = with_document(select_day(objects, day) if day else objects)
    readable = F.col("_doc").isNotNull()
    return rows.select(
        "object_key",
        readable.alias("readable"),
        F.when(readable, F.when(F.col("_positional"), "positional").otherwise("records")).alias("envelope"),
        typed_field(F.col("_doc"), "time", "bigint").alias("poll_time"),
        F.when(F.col("_states").isNotNull(), F.size("_states")).alias("states_count"),
    )


def archive_quarantine(objects: DataFrame) -> DataFrame:
    """Objects whose body is not a JSON object (for example a truncated
    upload), with their folder date, size and write time."""
    bad = objects.where(json_object(F.col("body")).isNull())
    return bad.select(
        "object_key", folder_date(F.col("object_key")).alias("folder_date"), "size_bytes", "last_modified"
    )


def archive_manifest(objects: DataFrame) -> DataFrame:
    """Objects and bytes per folder date and hour, over all nodes.  Reads
    only the key and size columns."""
    keyed = objects.select(
        folder_date(F.col("object_key")).alias("folder_date"),
        folder_hour(F.col("object_key")).alias("folder_hour"),
        "size_bytes",
    )
    return keyed.groupBy("folder_date", "folder_hour").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes")
    )


def decode_archive(objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every non-null state element of every readable object, typed.

    An array element is a positional vector: slots map in order (missing
    slots NULL, extra slots ignored) and it takes the object's ``time``.
    Any other element is read as a record: fields by name, with its own
    ``timestamp`` text read as UTC.  Text is kept as stored and NULL
    ``icao24`` is kept.  Columns: ``object_key``, ``state_index``,
    ``folder_date``, ``folder_hour``, ``snapshot_time``, the 17 fields and the
    object's ``keep`` columns.
    """
    docs = with_document(objects).where(F.col("_states").isNotNull())
    elements = docs.select(
        "object_key", *keep,
        typed_field(F.col("_doc"), "time", "bigint").alias("_time"),
        F.posexplode("_states").alias("state_index", "_e"),
    ).where(~F.is_variant_null("_e"))
    vector = as_vector(F.col("_e"))
    with_vector = elements.withColumn("_v", vector)
    parsed = with_vector.select(
        "object_key", *keep, "state_index", "_time", F.col("_v").isNotNull().alias("_positional"),
        decode_element(F.col("_v"), F.col("_e")).alias("r"),
    )
    snapshot = F.when(F.col("_positional"), F.timestamp_seconds(F.col("_time"))).otherwise(
        parse_iso_utc(F.col("r.timestamp"))
    )
    return parsed.select(
        "object_key",
        F.col("state_index").cast("int").alias("state_index"),
        folder_date(F.col("object_key")).alias("folder_date"),
        folder_hour(F.col("object_key")).alias("folder_hour"),
        snapshot.alias("snapshot_time"),
        *[F.col("r")[name].alias(name) for name in STATE_FIELD_NAMES],
        *keep,
    )


def flatten_snapshots(objects: DataFrame) -> DataFrame:
    """Position rows of archived snapshots (both envelopes): time, aircraft,
    callsign as stored, country and coordinates; NULL ``icao24`` dropped."""
    decoded = decode_archive(objects)
    return decoded.where(F.col("icao24").isNotNull()).select(
        "object_key", "state_index", F.col("snapshot_time").alias("timestamp"),
        "icao24", "callsign", "origin_country", "longitude", "latitude",
        F.col("baro_altitude").alias("altitude"),
    )
