"""Changes over time, from small mergeable sketches: fleets from week to week,
and hours with unusual traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.text import airline_code
from skytrace.functions.timeutil import utc_date, utc_hour, week_start

# Fleets up to 2^14 aircraft are counted exactly, larger ones within about 1 %.
FLEET_BITS = 14
# Percentiles are off by 0.3 % of the polls at most, and exact for few polls.
QUANTILE_SIZE = 1_600
USUAL = (0.05, 0.95)


def fleet_changes(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """Per Monday-based week and airline: how many aircraft (``icao24``,
    ignoring case) it kept from the week before, gained and lost.  Weeks run
    from the second with reports to the last; one without reports has empty
    fleets."""
    known = df.where(F.col("icao24").isNotNull()).select(
        week_start(utc_date(F.col(time_col))).alias("week_start"), airline_code(F.col("callsign")).alias("airline"), F.lower("icao24").alias("aircraft")
    )
    sketch = F.theta_sketch_agg("aircraft", FLEET_BITS)
    fleets = known.where(F.col("airline") != "UNKNOWN").groupBy("week_start", "airline").agg(sketch.alias("fleet"))
    before = fleets.select(F.date_add("week_start", 7).alias("week_start"), "airline", F.col("fleet").alias("earlier"))
    weeks = fleets.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    both = fleets.join(before, ["week_start", "airline"], "full").join(
        F.broadcast(weeks), (F.col("week_start") > F.col("first")) & (F.col("week_start") <= F.col("last"))
    )

    def count(common, alone):
        """``common`` of both fleets, or ``alone`` when one is empty."""
        estimate = F.when(F.col("fleet").isNotNull() & F.col("earlier").isNotNull(), F.theta_sketch_estimate(common))
        return F.coalesce(estimate, F.theta_sketch_estimate(alone) if alone else F.lit(0), F.lit(0)).cast("bigint")

    return both.select(
        "week_start",
        "airline",
        count(F.theta_intersection("fleet", "earlier"), None).alias("kept"),
        count(F.theta_difference("fleet", "earlier"), "fleet").alias("gained"),
        count(F.theta_difference("earlier", "fleet"), "earlier").alias("lost"),
    )


def unusual_traffic(df: DataFrame, time_col: str = "poll_time") -> DataFrame:
    """Per UTC date and hour with polls: the mean number of aircraft per poll,
    the usual range (5th to 95th percentile of the polls in the same hour of all
    earlier dates), and whether the mean is ``low``, ``high`` or ``usual``.  The
    first date of an hour has no row."""
    sizes = df.where(F.col("icao24").isNotNull()).groupBy(F.col(time_col).alias("poll")).agg(F.count_distinct(F.lower("icao24")).alias("aircraft"))
    hours = sizes.groupBy(utc_date(F.col("poll")).alias("analysis_date"), utc_hour(F.col("poll")).alias("hour")).agg(
        F.avg("aircraft").alias("avg_aircraft"), F.kll_sketch_agg_bigint("aircraft", QUANTILE_SIZE).alias("polls")
    )
    earlier = Window.partitionBy("hour").orderBy("analysis_date").rowsBetween(Window.unboundedPreceding, -1)
    merged = hours.withColumn("number", F.row_number().over(Window.partitionBy("hour").orderBy("analysis_date")))
    merged = merged.withColumn("before", F.kll_merge_agg_bigint("polls", QUANTILE_SIZE).over(earlier)).where(F.col("number") > 1)
    low, high = (F.kll_sketch_get_quantile_bigint("before", F.lit(share)) for share in USUAL)
    ranged = merged.select("analysis_date", "hour", "avg_aircraft", low.alias("usual_low"), high.alias("usual_high"))
    status = F.when(F.col("avg_aircraft") < F.col("usual_low"), "low").when(F.col("avg_aircraft") > F.col("usual_high"), "high").otherwise("usual")
    return ranged.withColumn("status", status)
