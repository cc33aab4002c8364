"""Per-aircraft tracks: altitude changes, flights, gaps, crossings,
descent episodes, emergency squawks, and duplicate reports.

Sequence steps use :mod:`skytrace.operators.sequence`, which splits each
aircraft's history into time buckets so a busy shared address stays
balanced across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.timeutil import utc_date
from skytrace.operators.enrich import descent_alert, tag_geofence
from skytrace.operators.sequence import (
    DEFAULT_BUCKET_SECONDS,
    key_tiebreak,
    key_time,
    ordering_key,
    with_last_marker,
    with_previous,
)
from skytrace.settings import DEFAULT_DESCENT, EMERGENCY_SQUAWKS, MONITORED_BOX, Box, DescentRule


def _seconds_between(later: str, earlier: str):
    return F.floor((F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000))


def _longer_than(seconds: int):
    """Whether more than ``seconds``, to the microsecond, have passed since the
    previous report."""
    return F.unix_micros("poll_time") - F.unix_micros("prev_poll_time") > seconds * 1_000_000


def altitude_delta(df: DataFrame, max_gap_seconds: int = 300, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per aircraft (``icao24`` as stored), each report with an altitude
    against the previous one in ``(poll_time, report_id)`` order: elapsed
    seconds, altitude change and rate.  Change and rate are NULL for the
    first report, a repeated report (0 s) or after a gap over
    ``max_gap_seconds``."""
    rows = df.where(F.col("icao24").isNotNull() & F.col("baro_altitude").isNotNull()).select(
        "report_id", "icao24", "poll_time", "baro_altitude"
    )
    paired = with_previous(rows, "icao24", ["poll_time", "report_id"], ["baro_altitude"], bucket_seconds=bucket_seconds)
    seconds = _seconds_between("poll_time", "prev_poll_time")
    usable = (seconds > 0) & (seconds <= max_gap_seconds)
    delta = F.when(usable, F.col("baro_altitude") - F.col("prev_baro_altitude"))
    return paired.select(
        "report_id", "icao24", "poll_time",
        F.col("prev_report_id"),
        seconds.cast("long").alias("seconds"),
        delta.alias("altitude_delta"),
        F.when(usable, delta / seconds).alias("altitude_rate"),
    )


def flight_sessions(df: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Split each aircraft's reports into flights: a new flight starts at
    its first report and after every silence longer than ``gap_seconds``."""
    rows = df.where(F.col("icao24").isNotNull()).select("icao24", "poll_time", "report_id", "baro_altitude")
    paired = with_previous(rows, "icao24", ["poll_time", "report_id"], bucket_seconds=bucket_seconds, keep_bucket=True)
    starts = F.col("prev_poll_time").isNull() | _longer_than(gap_seconds)
    marked = paired.withColumn("_start", F.when(starts, F.col("poll_time"))).drop("prev_poll_time", "prev_report_id")
    sessions = with_last_marker(marked, "icao24", ["poll_time", "report_id"], "_start", "flight_start", bucket_seconds)
    return sessions.groupBy("icao24", "flight_start").agg(
        F.max("poll_time").alias("flight_end"),
        F.count(F.lit(1)).alias("reports"),
        F.max("baro_altitude").alias("max_altitude"),
    )


def track_gaps(df: DataFrame, min_gap_seconds: int = 300, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Coverage gaps: consecutive distinct report times of one aircraft more
    than ``min_gap_seconds`` apart."""
    times = df.where(F.col("icao24").isNotNull()).select("icao24", "poll_time").dropDuplicates()
    paired = with_previous(times, "icao24", ["poll_time"], bucket_seconds=bucket_seconds)
    seconds = _seconds_between("poll_time", "prev_poll_time")
    return paired.where(_longer_than(min_gap_seconds)).select(
        "icao24",
        F.col("prev_poll_time").alias("gap_start"),
        F.col("poll_time").alias("gap_end"),
        seconds.cast("long").alias("gap_seconds"),
    )


def geofence_crossings(df: DataFrame, box: Box = MONITORED_BOX, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each entry into or exit from ``box`` between consecutive reports of
    one aircraft whose position is known (NULL tags are skipped)."""
    tagged = (
        tag_geofence(df.where(F.col("icao24").isNotNull()), box)
        .where(F.col("in_vietnam").isNotNull())
        .select("icao24", "poll_time", "report_id", "in_vietnam")
    )
    paired = with_previous(tagged, "icao24", ["poll_time", "report_id"], ["in_vietnam"], bucket_seconds=bucket_seconds)
    changed = paired.where(F.col("prev_in_vietnam").isNotNull() & (F.col("in_vietnam") != F.col("prev_in_vietnam")))
    return changed.select(
        "icao24", "report_id", "poll_time",
        F.when(F.col("in_vietnam"), "enter").otherwise("exit").alias("direction"),
    )


def _episode_rows(
    df: DataFrame, max_gap_seconds: int, rule: DescentRule, box: Box, bucket_seconds: int
) -> DataFrame:
    """Alerting reports with ``episode``: the ordering key of the first
    report of the run they belong to."""
    rows = (
        descent_alert(df.where(F.col("icao24").isNotNull()), rule, box)
        .withColumn("_alert", F.coalesce(F.col("descent_alert"), F.lit(False)))
        .select("icao24", "poll_time", "report_id", "_alert", "descent_rate", "baro_altitude")
    )
    paired = with_previous(
        rows, "icao24", ["poll_time", "report_id"], ["_alert"], bucket_seconds=bucket_seconds, keep_bucket=True
    )
    continues = (
        F.coalesce(F.col("prev__alert"), F.lit(False))
        & ~_longer_than(max_gap_seconds)
    )
    start = F.col("_alert") & ~F.coalesce(continues, F.lit(False))
    marked = paired.withColumn("_start", F.when(start, ordering_key("poll_time", "report_id"))).drop(
        "prev_poll_time", "prev_report_id", "prev__alert"
    )
    episodes = with_last_marker(marked, "icao24", ["poll_time", "report_id"], "_start", "episode", bucket_seconds)
    return episodes.where(F.col("_alert"))


def descent_episodes(
    df: DataFrame,
    max_gap_seconds: int = 300,
    rule: DescentRule = DEFAULT_DESCENT,
    box: Box = MONITORED_BOX,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Maximal runs of consecutive alerting reports of one aircraft, each at
    most ``max_gap_seconds`` after the previous; any other report ends a
    run."""
    return (
        _episode_rows(df, max_gap_seconds, rule, box, bucket_seconds)
        .groupBy("icao24", "episode")
        .agg(
            F.max("poll_time").alias("episode_end"),
            F.count(F.lit(1)).alias("reports"),
            F.max("descent_rate").alias("max_descent_rate"),
            F.min("baro_altitude").alias("min_altitude"),
        )
        .select(
            key_tiebreak(F.col("episode")).alias("first_report_id"),
            "icao24",
            key_time(F.col("episode")).alias("episode_start"),
            "episode_end", "reports", "max_descent_rate", "min_altitude",
        )
    )


def approach_profiles(
    df: DataFrame,
    max_gap_seconds: int = 300,
    rule: DescentRule = DEFAULT_DESCENT,
    box: Box = MONITORED_BOX,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every report of every descent episode, for reviewing rapid descents:
    its episode (first report id), seconds since the episode began,
    altitude and descent rate."""
    rows = _episode_rows(df, max_gap_seconds, rule, box, bucket_seconds)
    start = key_time(F.col("episode"))
    seconds = F.floor((F.unix_micros(F.col("poll_time")) - F.unix_micros(start)) / F.lit(1_000_000))
    return rows.select(
        key_tiebreak(F.col("episode")).alias("first_report_id"),
        "report_id", "icao24", "poll_time",
        seconds.cast("long").alias("seconds_from_start"),
        "baro_altitude", "descent_rate",
    )


def emergency_squawks(df: DataFrame) -> DataFrame:
    """Aircraft that broadcast an emergency squawk, per code: meaning, first
    and last sighting, and report count."""
    meaning = F.lit(None).cast("string")
    for code, text in reversed(list(EMERGENCY_SQUAWKS.items())):
        meaning = F.when(F.col("squawk") == code, text).otherwise(meaning)
    return (
        df.where(F.col("icao24").isNotNull() & F.col("squawk").isin(*EMERGENCY_SQUAWKS))
        .groupBy("icao24", "squawk")
        .agg(
            F.min("poll_time").alias("first_seen"),
            F.max("poll_time").alias("last_seen"),
            F.count(F.lit(1)).alias("reports"),
        )
        .select("icao24", "squawk", meaning.alias("meaning"), "first_seen", "last_seen", "reports")
    )


def distinct_reports(df: DataFrame, key: str = "report_id") -> DataFrame:
    """Rows equal in every column but ``key`` (NULLs equal) as one row, with the
    smallest key."""
    return df.groupBy(*(c for c in df.columns if c != key)).agg(F.min(key).alias(key))


def dedupe_reports(df: DataFrame, key: str = "report_id") -> DataFrame:
    """Collapse rows equal in every column but ``key`` (NULLs equal): one row
    per group with its smallest key and the number of copies.  Partial
    aggregation keeps a frequently repeated report cheap."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(*others).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("copies")).select(key, "copies")


def airspace_dwell(
    df: DataFrame, box: Box = MONITORED_BOX, max_gap_seconds: int = 300, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Time each aircraft spends inside ``box`` per UTC day: the sum of the
    gaps between consecutive known positions that are both inside and at
    most ``max_gap_seconds`` apart, credited to the day of the later one,
    with the number of such pairs."""
    tagged = (
        tag_geofence(df.where(F.col("icao24").isNotNull()), box)
        .where(F.col("in_vietnam").isNotNull())
        .select("icao24", "poll_time", "report_id", "in_vietnam")
    )
    paired = with_previous(tagged, "icao24", ["poll_time", "report_id"], ["in_vietnam"], bucket_seconds=bucket_seconds)
    seconds = _seconds_between("poll_time", "prev_poll_time")
    inside = (
        F.col("in_vietnam") & F.coalesce(F.col("prev_in_vietnam"), F.lit(False))
        & (seconds > 0) & ~_longer_than(max_gap_seconds)
    )
    return (
        paired.where(inside)
        .groupBy(utc_date(F.col("poll_time")).alias("analysis_date"), "icao24")
        .agg(F.sum(seconds).cast("long").alias("seconds_inside"), F.count(F.lit(1)).alias("pairs"))
    )
