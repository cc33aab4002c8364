"""Descent metrics and the rapid-descent alert."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrace.settings import DescentRule


def is_descending(vertical_rate: Column) -> Column:
    """``vertical_rate < 0``; NULL when the rate is NULL."""
    return vertical_rate < F.lit(0.0)


def descent_rate(vertical_rate: Column) -> Column:
    """The descent speed in m/s when descending, else 0.0 (also for NULL)."""
    return F.when(vertical_rate < F.lit(0.0), -vertical_rate).otherwise(F.lit(0.0))


def descent_alert(
    vertical_rate: Column, altitude: Column, in_monitored_box: Column, rule: DescentRule
) -> Column:
    """Descending, faster than the rule's rate, above its altitude, inside the
    box -- in three-valued logic, so a NULL term gives NULL unless another
    term is false.  The rate threshold is a magnitude; its sign is ignored."""
    return (
        is_descending(vertical_rate)
        & (descent_rate(vertical_rate) > F.lit(abs(rule.min_rate)))
        & (altitude > F.lit(rule.min_altitude))
        & in_monitored_box
    )
