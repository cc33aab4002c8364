"""The position history: every archived report once, by event date.

Archive folders follow the write time, and one report can be stored in
several objects.  The history puts each report under the UTC date it was
polled on and keeps the copy written last.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.timeutil import ts_literal, utc_date
from skytrace.plans import archive_jobs, replay
from skytrace.plans.store import TableStore
from skytrace.schemas import STATE_FIELD_NAMES, STATE_FIELDS
from skytrace.session import remove_own_folder, run_folder, use_utc
from skytrace.sources import archive
from skytrace.sources.messages import distinct_messages, parse_messages, with_event_time
from skytrace.sources.tables import read_table

REPORT = ["icao24", "longitude", "latitude"]

HISTORY_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType()), T.StructField("snapshot_time", T.TimestampType())]
    + [T.StructField(name, dtype) for name, dtype in STATE_FIELDS]
    + [
        T.StructField("object_key", T.StringType()),
        T.StructField("state_index", T.IntegerType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)
COLUMNS = HISTORY_SCHEMA.fieldNames()


def archived_reports(objects: DataFrame) -> DataFrame:
    """Every archived state with an aircraft and a time, under its event date."""
    rows = archive.decode_archive(objects, keep=("last_modified",))
    timed = rows.where(F.col("icao24").isNotNull() & F.col("snapshot_time").isNotNull())
    return timed.withColumn("event_date", utc_date(F.col("snapshot_time"))).select(*COLUMNS)


def one_per_report(rows: DataFrame) -> DataFrame:
    """Of rows with the same aircraft, time and position, the one of the object
    written last (then the greatest key and index), whole."""
    order = ["last_modified", "object_key", "state_index"]
    latest = F.max(F.struct(*order, *[c for c in COLUMNS if c not in order])).alias("r")
    keys = [F.col(c).alias(f"_{c}") for c in ("event_date", "snapshot_time", *REPORT)]
    return rows.groupBy(*keys).agg(latest).select(*[F.col("r")[c].alias(c) for c in COLUMNS])


def merge_history(objects: DataFrame, store: TableStore, table: str = "history") -> None:
    """Merge objects into the stored history.  Only the event dates they
    report on are rewritten; merging an object again changes nothing."""
    spark = objects.sparkSession
    staging = run_folder(spark, "history-staging")
    new_path, merged_path = posixpath.join(staging, "new"), posixpath.join(staging, "merged")
    one_per_report(archived_reports(objects)).write.parquet(new_path)
    new = spark.read.schema(HISTORY_SCHEMA).parquet(new_path)
    # One row per event date.
    dates = [row["event_date"] for row in new.select("event_date").distinct().collect()]
    stored = store.read(table, HISTORY_SCHEMA, COLUMNS).where(F.col("event_date").isin(dates))
    # Written in full before the stored dates are replaced.
    one_per_report(stored.unionByName(new)).write.parquet(merged_path)
    merged = spark.read.schema(HISTORY_SCHEMA).parquet(merged_path)
    laid_out = merged.repartitionByRange("event_date", "snapshot_time", "icao24").sortWithinPartitions("event_date", "snapshot_time")
    store.replace_partitions(laid_out, table, ["event_date"])
    remove_own_folder(spark, staging)


def position_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the whole landed archive into the history, list unreadable objects
    in the ``quarantine`` table, and read the history back."""
    use_utc(spark)
    store = store or TableStore(spark, run_folder(spark, "history"))
    objects = read_table(spark, data_dir, "archive_objects")
    merge_history(objects, store)
    archive_jobs.quarantine_archive(objects, store)
    return store.read("history", HISTORY_SCHEMA).select("event_date", "snapshot_time", *STATE_FIELD_NAMES, "object_key", "state_index")


def live_reports(messages: DataFrame) -> DataFrame:
    """The topic's reports, each once: of messages with the same aircraft, time
    and position the one that the broker received last."""
    arrival = ("kafka_ts", "kafka_partition", "kafka_offset")
    parsed = with_event_time(parse_messages(distinct_messages(messages), keep=arrival))
    rows = parsed.where(F.col("icao24").isNotNull() & F.col("event_time").isNotNull())
    latest = F.max(F.struct(*arrival, "origin_country")).alias("r")
    return rows.groupBy("event_time", *REPORT).agg(latest).select("event_time", "icao24", "r.origin_country")


def merged_country_traffic(spark: SparkSession, data_dir: str, cut: dt.datetime = replay.LAYER_CUT) -> DataFrame:
    """Distinct aircraft and reports per UTC date and country: from the archive
    before ``cut``, from the live topic from then on."""
    use_utc(spark)
    archived = archived_reports(read_table(spark, data_dir, "archive_objects"))
    finished = one_per_report(archived.where(F.col("snapshot_time") < ts_literal(cut))).select(
        F.lit("batch").alias("layer"), F.col("snapshot_time").alias("time"), "icao24", "origin_country"
    )
    live = live_reports(read_table(spark, data_dir, "live_messages")).where(F.col("event_time") >= ts_literal(cut))
    current = live.select(F.lit("speed").alias("layer"), F.col("event_time").alias("time"), "icao24", "origin_country")
    traffic = finished.unionByName(current).groupBy(utc_date(F.col("time")).alias("analysis_date"), "origin_country", "layer")
    return traffic.agg(F.count_distinct("icao24").alias("unique_aircraft"), F.count(F.lit(1)).alias("total_positions"))
