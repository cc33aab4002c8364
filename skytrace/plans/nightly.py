"""The nightly batch: one day's archive folders to country and hourly
reports, stored idempotently by run date.

A run date's input is the objects of that date's folders; folders follow
the write time, so a run can report rows of the day before.  The flattened
positions are staged once as Parquet in the run's folder (the JSON is
parsed once, and the lineage is cut on shared storage), then both reports
aggregate the staged columns.  Runs for several dates share one pass: the
run date is a column, and each report table is partitioned by it.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.records import json_object
from skytrace.functions.timeutil import utc_date
from skytrace.operators import reports
from skytrace.plans import archive_jobs, replay
from skytrace.plans.store import TableStore
from skytrace.session import remove_own_folder, run_folder, use_utc
from skytrace.sources import archive
from skytrace.sources.tables import read_table

log = logging.getLogger(__name__)

COUNTRY_REPORT = T.StructType(
    [
        T.StructField("analysis_date", T.DateType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("unique_flights", T.LongType()),
        T.StructField("total_positions", T.LongType()),
        T.StructField("run_date", T.DateType()),
    ]
)
DENSITY_REPORT = T.StructType(
    [
        T.StructField("analysis_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("flight_count", T.LongType()),
        T.StructField("unique_aircraft", T.LongType()),
        T.StructField("avg_density", T.DoubleType()),
        T.StructField("run_date", T.DateType()),
    ]
)

COUNTRY_TABLE = "country_report"
DENSITY_TABLE = "density_report"


@dataclass
class NightlyRun:
    """What a nightly run stored and what it set aside."""

    run_dates: list[dt.date]
    objects: int
    unreadable: int


def yesterday_utc(now: dt.datetime | None = None) -> dt.date:
    """The default run date: the UTC day before ``now``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return (now.astimezone(dt.timezone.utc) - dt.timedelta(days=1)).date()


def _folders_of(objects: DataFrame, run_dates: Iterable[dt.date]) -> DataFrame:
    days = sorted(set(run_dates))
    pattern = "|".join(f"({d:%Y/%m/%d})" for d in days)
    return objects.where(F.col("object_key").rlike(rf"{archive.NODE}({pattern})/"))


def run_nightly(
    spark: SparkSession,
    objects: DataFrame,
    run_dates: Iterable[dt.date],
    store: TableStore,
) -> NightlyRun:
    """Build and store the country and hourly reports of each run date from
    the objects of its folders.  Unreadable objects are counted, not fatal;
    a run date without rows writes nothing."""
    use_utc(spark)
    dates = sorted(set(run_dates))
    selected = _folders_of(objects, dates)
    seen = Observation("nightly_objects")
    observed = selected.observe(
        seen,
        F.count(F.lit(1)).alias("objects"),
        F.count_if(json_object(F.col("body")).isNull()).alias("unreadable"),
    )
    positions = archive.flatten_snapshots(observed).withColumn(
        "run_date", archive.folder_date(F.col("object_key"))
    )
    staging_root = run_folder(spark, "nightly-staging")
    staged_path = posixpath.join(staging_root, "positions")
    positions.select("run_date", "timestamp", "icao24", "origin_country").write.mode("overwrite").parquet(staged_path)
    counts = seen.get
    staged = spark.read.parquet(staged_path)

    by_run = staged.withColumnRenamed("timestamp", "poll_time")
    country = reports.country_traffic(by_run, keys=("run_date",))
    density = reports.hourly_density(by_run, keys=("run_date",))
    store.replace_partitions(country.select(*COUNTRY_REPORT.fieldNames()), COUNTRY_TABLE, ["run_date"])
    store.replace_partitions(density.select(*DENSITY_REPORT.fieldNames()), DENSITY_TABLE, ["run_date"])
    remove_own_folder(spark, staging_root)
    run = NightlyRun(dates, int(counts.get("objects", 0)), int(counts.get("unreadable", 0)))
    if run.unreadable:
        log.warning("nightly run %s: %d of %d objects unreadable", dates, run.unreadable, run.objects)
    return run


def read_country_report(store: TableStore, run_dates: Iterable[dt.date] | None = None) -> DataFrame:
    df = store.read(COUNTRY_TABLE, COUNTRY_REPORT)
    if run_dates is not None:
        df = df.where(F.col("run_date").isin(sorted(set(run_dates))))
    return df.select("run_date", "analysis_date", "origin_country", "unique_flights", "total_positions")


def read_density_report(store: TableStore, run_dates: Iterable[dt.date] | None = None) -> DataFrame:
    df = store.read(DENSITY_TABLE, DENSITY_REPORT)
    if run_dates is not None:
        df = df.where(F.col("run_date").isin(sorted(set(run_dates))))
    return df.select("run_date", "analysis_date", "hour", "flight_count", "unique_aircraft", "avg_density")


def nightly_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """The report store: ``root`` or a new folder under the checkpoint root."""
    return TableStore(spark, root or run_folder(spark, "reports"))


def daily_batch_reports(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = replay.RUN_DATE,
    store: TableStore | None = None,
) -> DataFrame:
    """One nightly run over the landed archive table: stores the country
    and hourly reports of ``run_date`` and returns the stored country
    report."""
    store = store or nightly_store(spark)
    objects = read_table(spark, data_dir, "archive_objects")
    run_nightly(spark, objects, [run_date], store)
    return read_country_report(store, [run_date])


def daily_backfill(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = replay.BACKFILL_FROM,
    last: dt.date = replay.BACKFILL_TO,
    store: TableStore | None = None,
) -> DataFrame:
    """Rerun the nightly batch for every date of ``[first, last]`` in one
    pass and return the stored hourly density reports of those runs.  Each
    run date replaces only its own partitions, so runs can repeat or come
    in any order."""
    store = store or nightly_store(spark)
    objects = read_table(spark, data_dir, "archive_objects")
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    run_nightly(spark, objects, dates, store)
    return read_density_report(store, dates)


def report_sink(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the country and hourly reports of every UTC date of the
    position table, keyed by run date, twice (a rerun), and read the
    country report back: reruns replace rather than duplicate."""
    use_utc(spark)
    store = store or nightly_store(spark)
    rows = read_table(spark, data_dir, "position_reports").select("poll_time", "icao24", "origin_country")
    dated = rows.withColumn("run_date", utc_date(F.col("poll_time")))
    country = reports.country_traffic(dated, keys=("run_date",))
    density = reports.hourly_density(dated, keys=("run_date",))
    for _ in range(2):
        store.replace_partitions(country.select(*COUNTRY_REPORT.fieldNames()), COUNTRY_TABLE, ["run_date"])
        store.replace_partitions(density.select(*DENSITY_REPORT.fieldNames()), DENSITY_TABLE, ["run_date"])
    return read_country_report(store).select("run_date", "origin_country", "unique_flights", "total_positions")


def nightly_from_files(spark: SparkSession, archive_root: str, run_date: dt.date, store_root: str) -> NightlyRun:
    """The nightly run over the archive's files: only ``run_date``'s folders
    are listed and read (a missing folder stores nothing), and the reports
    go to the store at ``store_root``."""
    objects = archive.read_archive_files(spark, archive_root, run_date)
    return run_nightly(spark, objects, [run_date], TableStore(spark, store_root))


def collect_to_report(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The whole cold path: archive the captured polls, then run the nightly
    reports of every folder date on the archive as stored.  Returns the
    country reports of all runs; a later call with the same ``store`` adds
    its polls to the archive."""
    use_utc(spark)
    store = store or nightly_store(spark)
    archive_jobs.write_raw_archive(read_table(spark, data_dir, "poll_captures"), store)
    stored = store.read("raw", archive_jobs.RAW_SCHEMA)
    # One row per archived day, from the folder names.
    days = [dt.date(int(r.year), int(r.month), int(r.day)) for r in stored.select("year", "month", "day").distinct().collect()]
    if days:
        run_nightly(spark, archive_jobs.latest_objects(stored), days, store)
    return read_country_report(store)
