"""Altitude forecasts learned from past tracks.

The model is a table: for aircraft at about the same height with about the
same vertical rate, the median altitude change over the horizon.  It has at
most ``RATES * HEIGHTS`` rows however much history it is learned from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.timeutil import ts_literal

HORIZON_SECONDS = 300
# Vertical rates by the m/s up to 25 either way (and unknown), heights by 500 m
# up to 15 km.
MAX_RATE, RATES = 25, 52
HEIGHT_STEP, HEIGHTS = 500, 31


def _rate_class() -> Column:
    rate = F.round(F.greatest(F.lit(-MAX_RATE), F.least(F.lit(MAX_RATE), F.col("vertical_rate")))).cast("int")
    return F.when(F.col("vertical_rate").isNull() | F.isnan("vertical_rate"), MAX_RATE + 1).otherwise(rate)


def _height_class() -> Column:
    return F.floor(F.greatest(F.lit(0), F.least(F.lit(HEIGHTS - 1), F.col("baro_altitude") / HEIGHT_STEP))).cast("int")


def with_outcome(reports: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Reports whose aircraft has another exactly ``horizon_seconds`` later,
    with its altitude (of several the smallest ``report_id``)."""
    known = reports.where(F.col("icao24").isNotNull() & F.col("baro_altitude").isNotNull() & ~F.isnan("baro_altitude"))
    later = known.groupBy("icao24", (F.col("poll_time") - F.make_dt_interval(secs=F.lit(horizon_seconds))).alias("poll_time"))
    outcome = later.agg(F.min_by("baro_altitude", "report_id").alias("actual_altitude"))
    rows = known.select("report_id", "icao24", "poll_time", "baro_altitude", _rate_class().alias("rate"), _height_class().alias("height"))
    return rows.join(outcome, ["icao24", "poll_time"])


def learn(outcomes: DataFrame) -> DataFrame:
    """Median altitude change per class of rate and height."""
    change = F.col("actual_altitude") - F.col("baro_altitude")
    return outcomes.groupBy("rate", "height").agg(F.percentile_approx(change, 0.5, F.lit(1000)).alias("change"))


def altitude_forecast(reports: DataFrame, cut: dt.datetime, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Forecasts for the reports from ``cut`` on, beside what came true.  Only
    tracks that had ended by ``cut`` are learned from; a class never seen
    before is forecast to keep its altitude."""
    outcomes = with_outcome(reports, horizon_seconds)
    model = learn(outcomes.where(F.col("poll_time") < ts_literal(cut - dt.timedelta(seconds=horizon_seconds))))
    scored = outcomes.where(F.col("poll_time") >= ts_literal(cut)).join(F.broadcast(model), ["rate", "height"], "left")
    predicted = F.greatest(F.lit(0.0), F.col("baro_altitude") + F.coalesce("change", F.lit(0.0)))
    return scored.select("report_id", "icao24", "poll_time", "actual_altitude", predicted.alias("predicted_altitude"))
