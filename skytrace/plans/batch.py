"""Batch jobs over the landed tables of a data folder.

Each function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame.  Reads go through :func:`read_table`, so only the
columns a job uses are scanned and range filters reach Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.text import normalize_callsign as clean_callsign
from skytrace.functions.timeutil import ts_literal
from skytrace.operators import enrich, forecast, health, ingest, live, outages, phases, reports, separation, tracks, trends
from skytrace.plans import replay
from skytrace.plans.store import TableStore
from skytrace.session import run_folder, use_utc
from skytrace.settings import TRIGGER_SECONDS, LiveView
from skytrace.sources import archive, captures
from skytrace.sources.messages import distinct_messages, parse_messages as parse, with_event_time
from skytrace.sources.tables import read_table


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "position_reports")


# --- enrichment -----------------------------------------------------------

def tag_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report tagged with whether it lies in the monitored box."""
    df = _reports(spark, data_dir).select("report_id", "latitude", "longitude")
    return enrich.tag_geofence(df)


def tag_national_airspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report tagged with whether it lies in the monitored box, and
    whether over the country itself."""
    return enrich.tag_airspace(tag_geofence(spark, data_dir))


def descent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's descending flag and descent rate."""
    return enrich.descent_metrics(_reports(spark, data_dir).select("report_id", "vertical_rate"))


def descent_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's airspace tag, descent metrics and rapid-descent alert."""
    df = _reports(spark, data_dir).select("report_id", "latitude", "longitude", "vertical_rate", "baro_altitude")
    return enrich.descent_alert(df).select("report_id", "in_vietnam", "is_descending", "descent_rate", "descent_alert")


def serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reports replayed as serving rows: each report is a received
    message, processed by the trigger that follows its poll."""
    df = _reports(spark, data_dir)
    return enrich.serving_rows(df, processed_at=enrich.next_trigger(F.col("poll_time")))


def serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen-column serving rows of all reports."""
    return serving_table(spark, data_dir)


def classify_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's category: emergency, landing, rapid descent or normal."""
    return enrich.classify_descent(_reports(spark, data_dir)).select("report_id", "category")


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports inside the wide regional box."""
    df = _reports(spark, data_dir).select("report_id", "icao24", "poll_time", "latitude", "longitude")
    return enrich.filter_region(df)


def normalize_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's callsign with edge white space removed, blank as NULL."""
    df = _reports(spark, data_dir).select("report_id", "callsign")
    return df.withColumn("callsign_clean", clean_callsign(F.col("callsign")))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report encoded as the JSON text of a live-topic message."""
    return ingest.encode_messages(_reports(spark, data_dir))


# --- tracks -----------------------------------------------------------------

def emergency_squawks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft that squawked an emergency code, per code."""
    df = _reports(spark, data_dir).select("icao24", "squawk", "poll_time")
    return tracks.emergency_squawks(df)


def geofence_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries into and exits from the monitored box."""
    return tracks.geofence_crossings(_reports(spark, data_dir))


def descent_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alerting reports per aircraft."""
    return tracks.descent_episodes(_reports(spark, data_dir))


def altitude_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Altitude change and rate since each aircraft's previous report."""
    return tracks.altitude_delta(_reports(spark, data_dir))


def flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights split at silences over thirty minutes."""
    return tracks.flight_sessions(_reports(spark, data_dir))


def track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage gaps over five minutes per aircraft."""
    return tracks.track_gaps(_reports(spark, data_dir))


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports stored more than once collapsed to one row each."""
    return tracks.dedupe_reports(_reports(spark, data_dir))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest position of every aircraft."""
    return live.latest_positions(_reports(spark, data_dir))


# --- live view --------------------------------------------------------------

def _serving_near(spark: SparkSession, data_dir: str, view: LiveView, lookback: dt.timedelta) -> DataFrame:
    """Serving rows of a replay, pre-filtered on ``poll_time`` so the scan
    skips row groups: a row processed in ``[as_of - lookback, as_of]`` was
    polled in ``[as_of - lookback - trigger, as_of]``."""
    df = _reports(spark, data_dir)
    lo = view.as_of - lookback - dt.timedelta(seconds=TRIGGER_SECONDS)
    near = df.where(F.col("poll_time").between(ts_literal(lo), ts_literal(view.as_of)))
    return enrich.serving_rows(near, processed_at=enrich.next_trigger(F.col("poll_time")))


def serving_scan(spark: SparkSession, data_dir: str, view: LiveView = replay.LIVE_VIEW) -> DataFrame:
    """Serving rows processed in the live view's look-back."""
    rows = _serving_near(spark, data_dir, view, view.flights_lookback)
    return live.serving_scan(rows, view.as_of, view.flights_lookback)


def recent_flights(spark: SparkSession, data_dir: str, view: LiveView = replay.LIVE_VIEW) -> DataFrame:
    """The live view: newest serving rows of the look-back, capped."""
    return live.recent_flights(_serving_near(spark, data_dir, view, view.flights_lookback), view)


def recent_alerts(spark: SparkSession, data_dir: str, view: LiveView = replay.LIVE_VIEW) -> DataFrame:
    """All recent alerts, steepest first."""
    return live.recent_alerts(_serving_near(spark, data_dir, view, view.alerts_lookback), view)


def top_alerts(spark: SparkSession, data_dir: str, view: LiveView = replay.LIVE_VIEW) -> DataFrame:
    """The alert panel: the ten steepest recent alerts."""
    return live.top_alerts(_serving_near(spark, data_dir, view, view.alerts_lookback), view)


def live_statistics(spark: SparkSession, data_dir: str, view: LiveView = replay.LIVE_VIEW) -> DataFrame:
    """Headline figures of the live view."""
    return live.live_statistics(_serving_near(spark, data_dir, view, view.flights_lookback), view)


def alert_count(spark: SparkSession, data_dir: str, view: LiveView = replay.LIVE_VIEW) -> DataFrame:
    """Recent alert rows and the aircraft behind them."""
    return live.alert_count(_serving_near(spark, data_dir, view, view.alerts_lookback), view)


def map_markers(spark: SparkSession, data_dir: str, view: LiveView = replay.LIVE_VIEW) -> DataFrame:
    """Map markers of the live view."""
    return live.map_markers(_serving_near(spark, data_dir, view, view.flights_lookback), view)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, view: LiveView = replay.LIVE_VIEW, store: TableStore | None = None
) -> DataFrame:
    """One dashboard refresh: stores the map markers and the alert panel as
    tables ``markers`` and ``alert_panel``, and returns the headline row."""
    store = store or TableStore(spark, run_folder(spark, "dashboard"))
    lookback = max(view.flights_lookback, view.alerts_lookback)
    refresh = live.dashboard_refresh(_serving_near(spark, data_dir, view, lookback), view)
    store.replace_folder(refresh.markers, "markers")
    store.replace_folder(refresh.alert_panel, "alert_panel")
    return refresh.headline


# --- reports ------------------------------------------------------------------

def _report_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports(spark, data_dir).select("poll_time", "icao24", "origin_country", "callsign")


def country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and country: distinct aircraft and report rows."""
    return reports.country_traffic(_report_input(spark, data_dir))


def hourly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and hour: report rows, distinct aircraft, reports per second."""
    return reports.hourly_density(_report_input(spark, data_dir))


def airline_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and airline: distinct aircraft and report rows."""
    return reports.airline_traffic(_report_input(spark, data_dir))


def market_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's daily share of distinct flights."""
    return reports.market_share_daily(_report_input(spark, data_dir))


def market_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's weekly share of distinct flights."""
    return reports.market_share_weekly(_report_input(spark, data_dir))


def country_market_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's weekly share of distinct flights."""
    return reports.country_market_share_weekly(_report_input(spark, data_dir))


def average_density_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean aircraft of an airline per poll, per day."""
    return reports.average_density_daily(_report_input(spark, data_dir))


def average_density_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean aircraft of a country per poll, per week."""
    return reports.average_density_weekly(_report_input(spark, data_dir))


def country_traffic_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and country: distinct aircraft and report rows."""
    return reports.country_traffic_weekly(_report_input(spark, data_dir))


def approx_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country traffic with an approximate aircraft count."""
    return reports.approx_country_traffic(_report_input(spark, data_dir))


def approx_hourly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly density with an approximate aircraft count."""
    return reports.approx_hourly_density(_report_input(spark, data_dir))


# --- live topic ---------------------------------------------------------------

def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "live_messages")


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message parsed into the 18 typed record fields."""
    return parse(distinct_messages(_messages(spark, data_dir)))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message's timestamp text and its event time."""
    msgs = distinct_messages(_messages(spark, data_dir))
    parsed = parse(msgs).select("kafka_partition", "kafka_offset", "timestamp")
    return with_event_time(parsed)


def topic_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = replay.TOPIC_AS_OF) -> DataFrame:
    """Per topic partition: message count, offset holes and staleness."""
    return health.topic_freshness(_messages(spark, data_dir), as_of)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report counts of the real-time path against the archive."""
    flattened = archive.flatten_snapshots(_objects(spark, data_dir))
    return health.layer_reconciliation(_messages(spark, data_dir), flattened)


# --- captured polls -------------------------------------------------------------

def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "poll_captures")


def drop_empty_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful polls whose payload carries at least one state."""
    return captures.drop_empty_polls(_polls(spark, data_dir))


def drop_short_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """State vectors of at least seventeen slots."""
    return captures.drop_short_states(_polls(spark, data_dir))


def decode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed state records of captured API payloads."""
    return captures.decode_states(_polls(spark, data_dir))


def html_to_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft rows extracted from saved traffic pages."""
    return captures.page_states(_polls(spark, data_dir))


def prefer_scraped_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll, whether its states come from the page or the payload."""
    return captures.prefer_scraped_states(_polls(spark, data_dir))


def ingest_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly audit of captured polls."""
    return ingest.ingest_statistics(_polls(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute feed health rollup."""
    return ingest.feed_health(_polls(spark, data_dir))


# --- archive ----------------------------------------------------------------------

def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "archive_objects")


def archive_day_scan(spark: SparkSession, data_dir: str, day: dt.date = replay.RUN_DATE) -> DataFrame:
    """Every archived object of one day's folders, read defensively."""
    return archive.archive_day_scan(_objects(spark, data_dir), day)


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects and bytes per archive folder hour."""
    return archive.archive_manifest(_objects(spark, data_dir).select("object_key", "size_bytes"))


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived objects that cannot be read as JSON objects."""
    return archive.archive_quarantine(_objects(spark, data_dir))


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position rows of all archived snapshots."""
    return archive.flatten_snapshots(_objects(spark, data_dir))


def airspace_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each aircraft spends inside the monitored box per day."""
    return tracks.airspace_dwell(_reports(spark, data_dir))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly reports and distinct aircraft per one-degree map cell."""
    df = _reports(spark, data_dir).select("poll_time", "icao24", "latitude", "longitude")
    return reports.grid_density(df)


def approach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report of every descent episode with its time from the start."""
    return tracks.approach_profiles(_reports(spark, data_dir))


def separation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters of two airborne aircraft closer than the separation minima."""
    return separation.separation_conflicts(_reports(spark, data_dir))


def altitude_forecast(spark: SparkSession, data_dir: str, cut: dt.datetime = replay.FORECAST_CUT) -> DataFrame:
    """Altitudes five minutes ahead for the reports from ``cut`` on."""
    return forecast.altitude_forecast(_reports(spark, data_dir), cut)


def outage_alerts(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = replay.OUTAGES_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """One alert per outage of the API or the topic.  A rerun replaces the
    stored alerts, so none is raised twice and an open one gets its end."""
    store = store or TableStore(spark, run_folder(spark, "outages"))
    found = outages.api_outages(_polls(spark, data_dir)).unionByName(outages.topic_outages(_messages(spark, data_dir), as_of))
    store.replace_folder(found, "outages")
    return store.read("outages", found.schema)


def flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight's phases on the ground, in climb, cruise and descent."""
    return phases.flight_phases(_reports(spark, data_dir))


# --- changes over time ------------------------------------------------------

def fleet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft kept, gained and lost per airline from week to week."""
    return trends.fleet_changes(_reports(spark, data_dir))


def unusual_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with unusually little or much traffic."""
    return trends.unusual_traffic(_reports(spark, data_dir))
