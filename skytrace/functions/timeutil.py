"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# ISO-8601 text with optional fraction and offset; text without an offset is
# given "+00:00" first, so it reads as UTC whatever the session time zone.
MORE_THAN_MICROS = r"(\.[0-9]{6})[0-9]+"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
HAS_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour (0-23) of a timestamp."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    # dayofweek is 1 for Sunday ... 7 for Saturday; Monday is 0 days back.
    return F.date_sub(date, F.pmod(F.dayofweek(date) + F.lit(5), F.lit(7)).cast("int"))


def floor_to_seconds(ts: Column, period_seconds: int) -> Column:
    """The timestamp rounded down to a multiple of ``period_seconds`` since
    the epoch (microsecond exact)."""
    micros = F.unix_micros(ts)
    step = F.lit(period_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text, with or without a UTC offset, to a timestamp; NULL for
    NULL or unreadable text.  Text without an offset is UTC; digits beyond
    microseconds are cut."""
    text = F.regexp_replace(text, MORE_THAN_MICROS, "$1")
    with_offset = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("+00:00")))
    return F.try_to_timestamp(with_offset, F.lit(ISO_PATTERN))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 UTC text ending in ``+00:00``; the fraction is written only
    when the timestamp has one (as Python's ``isoformat`` does)."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    day_secs = F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(day_secs / 3600),
        F.floor(F.pmod(day_secs, F.lit(3600)) / 60),
        F.pmod(day_secs, F.lit(60)),
    )
    fraction = F.when(micros != 0, F.format_string(".%06d", micros)).otherwise(F.lit(""))
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), clock, fraction, F.lit("+00:00"))


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the
    session time zone."""
    if value.tzinfo is None:
        raise ValueError("timestamps passed to jobs must be timezone-aware")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((value - epoch) // dt.timedelta(microseconds=1)))
