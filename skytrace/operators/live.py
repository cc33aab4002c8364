"""Live-dashboard queries over the serving table.

Every query takes an explicit ``as_of`` instant (via :class:`LiveView`)
instead of the wall clock, and every order ends in ``report_id`` so that
capped results are deterministic.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.timeutil import ts_literal
from skytrace.operators.ranking import global_rank
from skytrace.schemas import SERVING_COLUMNS
from skytrace.settings import LiveView

KEY = "report_id"


def _window(col: Column, as_of: dt.datetime, lookback: dt.timedelta) -> Column:
    return col.between(ts_literal(as_of - lookback), ts_literal(as_of))


def serving_scan(serving: DataFrame, as_of: dt.datetime, lookback: dt.timedelta) -> DataFrame:
    """Serving rows processed within ``[as_of - lookback, as_of]``."""
    return serving.where(_window(F.col("processed_at"), as_of, lookback))


def recent_flights(serving: DataFrame, view: LiveView) -> DataFrame:
    """The newest serving rows processed in the look-back, newest first,
    capped at ``view.flights_cap``, with their 1-based ``rank``.

    ``orderBy`` next to ``limit`` plans as a per-partition top-k merge, so
    only ``cap`` rows per partition ever move."""
    order = [F.col("processed_at").desc(), F.col(KEY).asc()]
    top = serving_scan(serving, view.as_of, view.flights_lookback).orderBy(*order).limit(view.flights_cap)
    # At most ``flights_cap`` rows remain, so one partition is enough here.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", KEY, *SERVING_COLUMNS)


def current_alerts(serving: DataFrame, view: LiveView) -> DataFrame:
    """All alerting rows processed in the alert look-back."""
    return serving_scan(serving, view.as_of, view.alerts_lookback).where(F.col("descent_alert"))


def recent_alerts(serving: DataFrame, view: LiveView) -> DataFrame:
    """All alerting rows processed in the alert look-back, steepest first,
    with their 1-based ``rank``.  Uncapped, so ranked without a single
    partition."""
    ranked = global_rank(current_alerts(serving, view), [F.col("descent_rate").desc(), F.col(KEY).asc()])
    return ranked.select("rank", KEY, *SERVING_COLUMNS)


def top_alerts(serving: DataFrame, view: LiveView) -> DataFrame:
    """The alert panel: the ``panel_size`` steepest recent alerts."""
    order = [F.col("descent_rate").desc(), F.col(KEY).asc()]
    top = current_alerts(serving, view).orderBy(*order).limit(view.panel_size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", KEY, "callsign", "altitude", "descent_rate", "origin_country")


def _live_figures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("icao24").alias("aircraft"),
        F.max("altitude").alias("max_altitude"),
        F.avg("velocity").alias("avg_velocity"),
    ]


def live_statistics(serving: DataFrame, view: LiveView) -> DataFrame:
    """One row of headline figures over the capped live view: rows,
    distinct aircraft (NULL is not one), highest altitude, mean speed."""
    return recent_flights(serving, view).agg(*_live_figures())


def alert_count(serving: DataFrame, view: LiveView) -> DataFrame:
    """One row: alert rows in the alert look-back and the distinct aircraft
    behind them, before any cut."""
    alerts = serving_scan(serving, view.as_of, view.alerts_lookback).where(F.col("descent_alert"))
    return alerts.agg(
        F.count(F.lit(1)).alias("alert_rows"), F.count_distinct("icao24").alias("alert_aircraft")
    )


def map_markers(serving: DataFrame, view: LiveView) -> DataFrame:
    """Markers for the live view's rows that have both coordinates: red for
    an alert, else blue; label ``<callsign> - Alt: <n>m`` with the altitude
    rounded half to even, ``N/A`` and 0 for NULLs."""
    rows = recent_flights(serving, view).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    metres = F.bround(F.coalesce(F.col("altitude"), F.lit(0.0)), 0).cast("long").cast("string")
    label = F.concat(F.coalesce(F.col("callsign"), F.lit("N/A")), F.lit(" - Alt: "), metres, F.lit("m"))
    colour = F.when(F.col("descent_alert"), "red").otherwise("blue")
    return rows.select(KEY, "latitude", "longitude", colour.alias("colour"), label.alias("label"))


@dataclass
class DashboardRefresh:
    """One refresh of the live dashboard."""

    headline: DataFrame
    markers: DataFrame
    alert_panel: DataFrame


def dashboard_refresh(serving: DataFrame, view: LiveView) -> DashboardRefresh:
    """Headline figures, map markers and the alert panel of one refresh.

    The headline is a single aggregate over the capped live rows and the
    recent alerts, tagged and unioned, so no join is needed."""
    live = recent_flights(serving, view).select(F.lit("live").alias("_src"), "icao24", "altitude", "velocity")
    alerts = (
        serving_scan(serving, view.as_of, view.alerts_lookback)
        .where(F.col("descent_alert"))
        .select(F.lit("alert").alias("_src"), "icao24", "altitude", "velocity")
    )
    is_live = F.col("_src") == "live"
    is_alert = F.col("_src") == "alert"
    headline = live.unionByName(alerts).agg(
        F.count_if(is_live).alias("live_rows"),
        F.count_distinct(F.when(is_live, F.col("icao24"))).alias("aircraft"),
        F.max(F.when(is_live, F.col("altitude"))).alias("max_altitude"),
        F.avg(F.when(is_live, F.col("velocity"))).alias("avg_velocity"),
        F.count_if(is_alert).alias("alert_rows"),
        F.count_distinct(F.when(is_alert, F.col("icao24"))).alias("alert_aircraft"),
    )
    headline = headline.select(ts_literal(view.as_of).alias("as_of"), "*")
    return DashboardRefresh(headline, map_markers(serving, view), top_alerts(serving, view))


def latest_positions(df: DataFrame) -> DataFrame:
    """One current position per aircraft: its latest report with both
    coordinates (ties: greater ``time_position``, NULL lowest, then greater
    ``report_id``).  ``max`` over a struct is partially aggregated, so a
    busy address costs one row per task before the shuffle."""
    latest = F.max(
        F.struct(
            "poll_time", "time_position", "report_id", "callsign",
            "latitude", "longitude", "baro_altitude", "velocity", "true_track",
        )
    ).alias("r")
    chosen = (
        df.where(F.col("icao24").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("icao24")
        .agg(latest)
    )
    return chosen.select(
        "icao24", "r.report_id", "r.poll_time", "r.callsign", "r.latitude", "r.longitude",
        "r.baro_altitude", "r.velocity", "r.true_track",
    )
