"""Parameters of the jobs, as frozen dataclasses.

Transforms never read the wall clock or the environment; thresholds, boxes
and the ``as_of`` instant arrive as arguments with these defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """A latitude/longitude rectangle, bounds inclusive."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# The monitored airspace box used by the real-time alerting path.
MONITORED_BOX = Box(lat_min=8.5, lat_max=23.5, lon_min=102.0, lon_max=109.5)

# The country's simplified outline: closed rings of (longitude, latitude).
NATIONAL_OUTLINE = (
    (
        (102.1, 22.4), (105.3, 23.3), (108.0, 21.6), (105.9, 19.0), (108.9, 15.3), (109.4, 12.0), (106.8, 10.3),
        (104.8, 8.6), (104.4, 10.4), (107.5, 12.3), (107.3, 15.0), (105.1, 18.6), (103.9, 20.4),
    ),
)

# The wide regional box used for storage and batch analysis.
REGION_BOX = Box(lat_min=-11.0, lat_max=29.0, lon_min=92.0, lon_max=141.0)


@dataclass(frozen=True)
class DescentRule:
    """A report alerts when it descends faster than ``min_rate`` (m/s)
    above ``min_altitude`` (m) inside the monitored box."""

    min_rate: float = 5.0
    min_altitude: float = 500.0
    emergency_rate: float = 10.0
    landing_altitude: float = 500.0


DEFAULT_DESCENT = DescentRule()

# Squawk codes that signal an emergency, and their meaning.
EMERGENCY_SQUAWKS = {
    "7500": "unlawful_interference",
    "7600": "radio_failure",
    "7700": "general_emergency",
}


@dataclass(frozen=True)
class LiveView:
    """Parameters of the live dashboard queries."""

    as_of: dt.datetime
    flights_lookback: dt.timedelta = dt.timedelta(minutes=5)
    flights_cap: int = 500
    alerts_lookback: dt.timedelta = dt.timedelta(minutes=1)
    panel_size: int = 10


# The trigger period of the real-time job; serving rows are stamped with the
# end of the trigger that processed them.
TRIGGER_SECONDS = 30


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    """A timezone-aware UTC datetime."""
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=dt.timezone.utc)
