"""Daily and weekly traffic reports over position rows.

Inputs carry ``poll_time`` (a timestamp), ``icao24``, ``origin_country`` and
``callsign``.  All distinct counts are exact unless the name says
``approx``; Spark plans a single exact distinct as a two-level aggregate
(partial on ``(group, icao24)``, then per group), so a hot aircraft or
country never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.text import airline_code, normalize_callsign
from skytrace.functions.timeutil import utc_date, utc_hour, week_start

# Sketches of 2^14 registers: a standard error of 0.8 % for large groups.
# Small groups keep a short list instead, which is cheap and nearly exact.
SKETCH_BITS = 14


def distinct_sketch(column: str, bits: int = SKETCH_BITS) -> Column:
    """A mergeable HyperLogLog sketch of the distinct non-null values."""
    return F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), bits)


def approx_distinct(column: str) -> Column:
    """Approximate number of distinct non-null values."""
    return F.hll_sketch_estimate(distinct_sketch(column))


def _dated(df: DataFrame, time_col: str) -> DataFrame:
    return df.where(F.col("icao24").isNotNull()).withColumn("analysis_date", utc_date(F.col(time_col)))


def country_traffic(df: DataFrame, time_col: str = "poll_time", keys: tuple[str, ...] = ()) -> DataFrame:
    """Per UTC date and origin country (and the extra ``keys``): distinct
    aircraft and report rows.  NULL ``icao24`` rows are ignored; a NULL
    country is its own group."""
    return _dated(df, time_col).groupBy(*keys, "analysis_date", "origin_country").agg(
        F.count_distinct("icao24").alias("unique_flights"),
        F.count(F.lit(1)).alias("total_positions"),
    )


def approx_country_traffic(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """:func:`country_traffic` with a HyperLogLog aircraft count: one
    shuffle of small sketches instead of a shuffle of ``(group, aircraft)``
    pairs."""
    return _dated(df, time_col).groupBy("analysis_date", "origin_country").agg(
        approx_distinct("icao24").alias("approx_aircraft"),
        F.count(F.lit(1)).alias("total_positions"),
    )


def hourly_density(df: DataFrame, time_col: str = "poll_time", keys: tuple[str, ...] = ()) -> DataFrame:
    """Per UTC date and hour (and the extra ``keys``): report rows, distinct
    aircraft and reports per second (always over 3600 s)."""
    out = (
        _dated(df, time_col)
        .withColumn("hour", utc_hour(F.col(time_col)))
        .groupBy(*keys, "analysis_date", "hour")
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            F.count_distinct("icao24").alias("unique_aircraft"),
        )
    )
    return out.withColumn("avg_density", F.col("flight_count") / F.lit(3600.0))


def approx_hourly_density(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """:func:`hourly_density` with an approximate aircraft count."""
    out = (
        _dated(df, time_col)
        .withColumn("hour", utc_hour(F.col(time_col)))
        .groupBy("analysis_date", "hour")
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            approx_distinct("icao24").alias("approx_aircraft"),
        )
    )
    return out.withColumn("avg_density", F.col("flight_count") / F.lit(3600.0))


def airline_traffic(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """Per UTC date and airline (callsign prefix, else ``UNKNOWN``):
    distinct aircraft and report rows."""
    return (
        _dated(df, time_col)
        .withColumn("airline", airline_code(F.col("callsign")))
        .groupBy("analysis_date", "airline")
        .agg(
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.count(F.lit(1)).alias("total_positions"),
        )
    )


def country_traffic_weekly(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """Per Monday-based week and origin country: distinct aircraft and rows."""
    return (
        df.where(F.col("icao24").isNotNull())
        .withColumn("week_start", week_start(utc_date(F.col(time_col))))
        .groupBy("week_start", "origin_country")
        .agg(
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.count(F.lit(1)).alias("total_positions"),
        )
    )


def flights(df: DataFrame, time_col: str = "poll_time", extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct flights: ``(flight_date, icao24, callsign)`` with the
    callsign normalized; rows with NULL ``icao24`` or callsign are ignored.
    ``extra`` columns are kept, so a flight seen under several values of
    them appears once per value."""
    return (
        df.select(
            utc_date(F.col(time_col)).alias("flight_date"),
            F.col("icao24"),
            normalize_callsign(F.col("callsign")).alias("callsign"),
            *extra,
        )
        .where(F.col("icao24").isNotNull() & F.col("callsign").isNotNull())
        .dropDuplicates()
    )


def _share(counted: DataFrame, period: str, group: str, totals: DataFrame | None = None) -> DataFrame:
    if totals is None:
        # One row per (period, group): the window holds a handful of groups.
        total = F.sum("flights").over(Window.partitionBy(period))
        out = counted.withColumn("total_flights", total)
    else:
        # totals has one row per period, so its size is bounded by the span
        # of the data (days or weeks), never by its volume.
        out = counted.join(F.broadcast(totals), period)
    return out.withColumn("share", F.col("flights") / F.col("total_flights")).select(
        period, group, "flights", "total_flights", "share"
    )


def market_share_daily(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """Each airline's share of the day's distinct flights."""
    counted = (
        flights(df, time_col)
        .withColumn("airline", airline_code(F.col("callsign")))
        .groupBy(F.col("flight_date").alias("analysis_date"), "airline")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    return _share(counted, "analysis_date", "airline")


def market_share_weekly(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """Each airline's share of distinct flights per Monday-based week."""
    counted = (
        flights(df, time_col)
        .withColumn("airline", airline_code(F.col("callsign")))
        .groupBy(week_start(F.col("flight_date")).alias("week_start"), "airline")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    return _share(counted, "week_start", "airline")


def country_market_share_weekly(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """Each origin country's share of distinct flights per Monday-based
    week.  A flight seen under several countries counts once for each, but
    once in the week's total, so shares can sum above one."""
    per_country = flights(df, time_col, extra=("origin_country",)).withColumn(
        "week_start", week_start(F.col("flight_date"))
    )
    counted = per_country.groupBy("week_start", "origin_country").agg(F.count(F.lit(1)).alias("flights"))
    totals = (
        per_country.groupBy("week_start")
        .agg(F.count_distinct("flight_date", "icao24", "callsign").alias("total_flights"))
    )
    return _share(counted, "week_start", "origin_country", totals)


def _polls(df: DataFrame, period: Column, time_col: str) -> DataFrame:
    """Distinct poll instants per period over all rows (aircraft or not)."""
    return df.groupBy(period.alias("period")).agg(F.count_distinct(time_col).alias("polls"))


def _average_density(df: DataFrame, period: Column, group: Column, time_col: str) -> DataFrame:
    seen = (
        df.where(F.col("icao24").isNotNull())
        .groupBy(period.alias("period"), group.alias("grp"))
        .agg(F.count_distinct(time_col, "icao24").alias("aircraft_polls"))
    )
    # One row per day or week: bounded by the time span, safe to broadcast.
    polls = _polls(df, period, time_col)
    return seen.join(F.broadcast(polls), "period").withColumn(
        "avg_aircraft", F.col("aircraft_polls") / F.col("polls")
    )


def average_density_daily(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """Mean number of an airline's aircraft per poll, per UTC day, over all
    polls of that day."""
    out = _average_density(df, utc_date(F.col(time_col)), airline_code(F.col("callsign")), time_col)
    return out.select(
        F.col("period").alias("analysis_date"), F.col("grp").alias("airline"),
        "aircraft_polls", "polls", "avg_aircraft",
    )


def average_density_weekly(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """Mean number of a country's aircraft per poll, per Monday-based week,
    over all polls of that week."""
    out = _average_density(df, week_start(utc_date(F.col(time_col))), F.col("origin_country"), time_col)
    return out.select(
        F.col("period").alias("week_start"), F.col("grp").alias("origin_country"),
        "aircraft_polls", "polls", "avg_aircraft",
    )


def grid_density(df: DataFrame, cell_degrees: float = 1.0, time_col: str = "poll_time") -> DataFrame:
    """Traffic heat map: per UTC date, hour and map cell of ``cell_degrees``
    (south-west corner), the reports and distinct aircraft seen there.
    Rows without an aircraft or a position are ignored."""
    positioned = _dated(df, time_col).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = positioned.select(
        "analysis_date",
        utc_hour(F.col(time_col)).alias("hour"),
        (F.floor(F.col("latitude") / F.lit(cell_degrees)) * F.lit(cell_degrees)).alias("cell_lat"),
        (F.floor(F.col("longitude") / F.lit(cell_degrees)) * F.lit(cell_degrees)).alias("cell_lon"),
        "icao24",
    )
    return cells.groupBy("analysis_date", "hour", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("icao24").alias("aircraft")
    )
