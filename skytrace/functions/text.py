"""Callsign cleaning and airline codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either edge of a text value: Unicode white space plus the
# ASCII information separators (0x1C-0x1F), which Python's str.strip() also
# removes.
EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# An airline code: three upper-case ASCII letters followed by a digit.
AIRLINE_PATTERN = r"^([A-Z]{3})[0-9]"

UNKNOWN_AIRLINE = "UNKNOWN"


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, EDGE_WHITESPACE, "")


def normalize_callsign(callsign: Column) -> Column:
    """Strip edge white space; an empty result or NULL gives NULL."""
    return F.nullif(strip_edges(callsign), F.lit(""))


def airline_code(callsign: Column) -> Column:
    """The airline a callsign belongs to: its first three characters when
    they are upper-case letters followed by a digit, else ``UNKNOWN``.

    The callsign is normalized first, so padding and blank values do not
    matter.
    """
    code = F.regexp_extract(normalize_callsign(callsign), AIRLINE_PATTERN, 1)
    return F.when(code != "", code).otherwise(F.lit(UNKNOWN_AIRLINE))
