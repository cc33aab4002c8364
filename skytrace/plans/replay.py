"""Parameters for replaying the stored feed capture.

The stored capture spans 2026-03-14 18:00 to 2026-03-16 02:00 UTC.  Jobs
that would read the wall clock in production (``as_of`` of the live view,
the nightly run date) take these instants by default, so replays are
repeatable; pass other values to run against other data.
"""

from __future__ import annotations

import datetime as dt

from skytrace.settings import LiveView, utc

# The instant the live dashboard is refreshed at in a replay.
LIVE_AS_OF = utc(2026, 3, 15, 6, 0, 0)

# The nightly run replayed by default, and the backfill range.
RUN_DATE = dt.date(2026, 3, 15)
BACKFILL_FROM = dt.date(2026, 3, 14)
BACKFILL_TO = dt.date(2026, 3, 16)

# The instant the topic health check is taken at in a replay.
TOPIC_AS_OF = utc(2026, 3, 16, 2, 0, 0)

LIVE_VIEW = LiveView(as_of=LIVE_AS_OF)

# From this instant on the live topic counts, before it the archive.
LAYER_CUT = utc(2026, 3, 16)

# The instant outages are looked for at in a replay.
OUTAGES_AS_OF = utc(2026, 3, 16, 6, 0, 0)

# Forecasts learn from reports before this instant and are made from then on.
FORECAST_CUT = utc(2026, 3, 15, 18, 0, 0)
