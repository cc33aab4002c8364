"""The state record and the tables built from it.

One table, ``STATE_FIELDS``, lists the 17 slots of a state vector in their
positional order with their Spark types; decoding, encoding and the message
schema are all derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 slots of a state vector, in positional order, with their types.
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.ArrayType(T.IntegerType())),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.IntegerType()),
]

STATE_FIELD_NAMES: list[str] = [name for name, _ in STATE_FIELDS]

# Number of slots a state vector must have to be decoded.
STATE_SLOTS = len(STATE_FIELDS)

# The live-topic message: collector timestamp text plus the 17 fields.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.StringType())]
    + [T.StructField(name, dtype) for name, dtype in STATE_FIELDS]
)

# Columns of the serving table written by the real-time job.
SERVING_COLUMNS: list[str] = [
    "timestamp",
    "icao24",
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "altitude",
    "velocity",
    "vertical_rate",
    "in_vietnam",
    "is_descending",
    "descent_rate",
    "descent_alert",
    "processed_at",
]

# Schemas of the landed tables read by the jobs.
POSITION_REPORTS = T.StructType(
    [T.StructField("report_id", T.LongType()), T.StructField("poll_time", T.TimestampType())]
    + [T.StructField(name, dtype) for name, dtype in STATE_FIELDS]
)

LIVE_MESSAGES = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

ARCHIVE_OBJECTS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

POLL_CAPTURES = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "position_reports": POSITION_REPORTS,
    "live_messages": LIVE_MESSAGES,
    "archive_objects": ARCHIVE_OBJECTS,
    "poll_captures": POLL_CAPTURES,
}
