"""JSON values are read only where their type fits; made-up messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skytrace.functions.records import json_object, parse_message
from skytrace.functions.timeutil import parse_iso_utc


def _one(spark, text, column):
    return spark.createDataFrame([(text,)], "value string").select(column(F.col("value")).alias("r")).first().r


@pytest.mark.parametrize(
    "field, value, want",
    [
        ("callsign", "5", None), ("callsign", '{"a": 1}', None), ("callsign", '"VJC1"', "VJC1"), ("callsign", "true", None),
        ("velocity", '"NaN"', None), ("velocity", '"12"', None), ("velocity", "12", 12.0), ("velocity", "1.5e1", 15.0),
        ("last_contact", "1.5", None), ("last_contact", "7", 7), ("on_ground", "1", None), ("on_ground", "true", True),
        ("sensors", "[1, 2]", [1, 2]), ("sensors", "3", None), ("squawk", "null", None),
    ],
)
def test_field_types(spark, field, value, want):
    assert _one(spark, f'{{"icao24": "a", "{field}": {value}}}', parse_message)[field] == want


@pytest.mark.parametrize("text", ['{"icao24":"a"} junk', '{"icao24":"a"}, {}', '{"icao24":"a"', "[1]", "", None, '"a"'])
def test_only_one_whole_object_is_a_message(spark, text):
    assert _one(spark, text, json_object) is None
    assert _one(spark, text, parse_message) is None or _one(spark, text, parse_message).icao24 is None


def test_long_fractions_are_cut(spark):
    got = _one(spark, "2026-03-15T06:00:00.123456789+00:00", lambda c: F.unix_micros(parse_iso_utc(c)))
    assert got == int(dt.datetime(2026, 3, 15, 6, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 123_456
