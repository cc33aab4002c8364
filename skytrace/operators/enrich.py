"""Airspace tagging, descent metrics and alerts, serving rows.

Each function adds columns and drops no rows unless it says so; NULL is a
real outcome of the geofence and alert logic and is never coalesced away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions import descent as D
from skytrace.functions.geo import in_box
from skytrace.functions.polygon import Ring, in_outline
from skytrace.functions.timeutil import floor_to_seconds
from skytrace.schemas import SERVING_COLUMNS
from skytrace.settings import DEFAULT_DESCENT, MONITORED_BOX, NATIONAL_OUTLINE, REGION_BOX, TRIGGER_SECONDS, Box, DescentRule


def tag_geofence(
    df: DataFrame, box: Box = MONITORED_BOX, out: str = "in_vietnam",
    latitude: str = "latitude", longitude: str = "longitude",
) -> DataFrame:
    """Add ``out``: whether the report lies inside ``box`` (three-valued)."""
    return df.withColumn(out, in_box(F.col(latitude), F.col(longitude), box))


def tag_airspace(df: DataFrame, outline: tuple[Ring, ...] = NATIONAL_OUTLINE) -> DataFrame:
    """Add ``in_airspace``: whether the report lies over the country itself;
    NULL without a position."""
    return df.withColumn("in_airspace", in_outline(F.col("longitude"), F.col("latitude"), outline))


def descent_metrics(df: DataFrame, vertical_rate: str = "vertical_rate") -> DataFrame:
    """Add ``is_descending`` and ``descent_rate`` from the vertical rate."""
    vr = F.col(vertical_rate)
    return df.withColumn("is_descending", D.is_descending(vr)).withColumn(
        "descent_rate", D.descent_rate(vr)
    )


def descent_alert(
    df: DataFrame,
    rule: DescentRule = DEFAULT_DESCENT,
    box: Box = MONITORED_BOX,
    altitude: str = "baro_altitude",
) -> DataFrame:
    """Add ``in_vietnam``, ``is_descending``, ``descent_rate`` and
    ``descent_alert``."""
    tagged = descent_metrics(tag_geofence(df, box))
    return tagged.withColumn(
        "descent_alert",
        D.descent_alert(F.col("vertical_rate"), F.col(altitude), F.col("in_vietnam"), rule),
    )


def next_trigger(ts: Column, trigger_seconds: int = TRIGGER_SECONDS) -> Column:
    """The end of the processing trigger that picks up a report received at
    ``ts``: ``ts`` rounded down to the trigger period, plus one period.
    A stand-in for the processing clock when replaying stored reports."""
    return floor_to_seconds(ts, trigger_seconds) + F.make_dt_interval(secs=F.lit(trigger_seconds))


def serving_rows(
    df: DataFrame,
    processed_at: Column | None = None,
    event_time: str = "poll_time",
    keep: tuple[str, ...] = ("report_id",),
    rule: DescentRule = DEFAULT_DESCENT,
    box: Box = MONITORED_BOX,
) -> DataFrame:
    """The fourteen serving columns (plus the ``keep`` columns first):
    reports tagged with airspace and descent alerts, ``altitude`` renamed
    from ``baro_altitude`` and stamped with ``processed_at`` (by default the
    time the micro-batch runs)."""
    stamp = F.current_timestamp() if processed_at is None else processed_at
    enriched = descent_alert(df, rule, box).withColumn("timestamp", F.col(event_time))
    enriched = enriched.withColumn("altitude", F.col("baro_altitude")).withColumn("processed_at", stamp)
    return enriched.select(*keep, *SERVING_COLUMNS)


def classify_descent(df: DataFrame, rule: DescentRule = DEFAULT_DESCENT, box: Box = MONITORED_BOX) -> DataFrame:
    """Add ``category``, first match wins: ``emergency`` (emergency squawk,
    or an alert steeper than the emergency rate), ``landing`` (descending,
    airborne, at or below the landing altitude), ``rapid_descent`` (other
    alerts), else ``normal``.  A NULL condition is not a match."""
    alerted = descent_alert(df, rule, box)
    alert = F.coalesce(F.col("descent_alert"), F.lit(False))
    emergency = F.coalesce(F.col("squawk").isin("7500", "7600", "7700"), F.lit(False)) | (
        alert & (F.col("descent_rate") > F.lit(rule.emergency_rate))
    )
    landing = F.coalesce(
        F.col("is_descending")
        & (~F.col("on_ground"))
        & (F.col("baro_altitude") <= F.lit(rule.landing_altitude)),
        F.lit(False),
    )
    category = (
        F.when(emergency, "emergency")
        .when(landing, "landing")
        .when(alert, "rapid_descent")
        .otherwise("normal")
    )
    return alerted.withColumn("category", category)


def filter_region(df: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Keep reports with both coordinates inside ``box`` (inclusive).  A
    plain range predicate, so Parquet scans can skip row groups."""
    return df.where(
        F.col("latitude").between(box.lat_min, box.lat_max)
        & F.col("longitude").between(box.lon_min, box.lon_max)
    )
