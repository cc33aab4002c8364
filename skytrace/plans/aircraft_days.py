"""Distinct aircraft over any range of dates, without reading positions again.

Each day leaves one bitmap of aircraft addresses per group (a country, an hour)
and block of addresses.  Bitmaps of several days merge by OR, so a month costs as
many small rows as it has days, and the counts are exact.  Ids that are not six
lower-case hex digits are kept as they are, in a table beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.timeutil import utc_date, utc_hour
from skytrace.plans.store import TableStore
from skytrace.session import run_folder, use_utc
from skytrace.sources.tables import read_table

GROUPS = {"origin_country": T.StringType(), "hour": T.IntegerType()}


def _schema(group: str, *fields: T.StructField) -> T.StructType:
    every = (T.StructField("analysis_date", T.DateType()), T.StructField(group, GROUPS[group]), T.StructField("positions", T.LongType()))
    return T.StructType([*every, *fields])


_BITMAP = (T.StructField("block", T.LongType()), T.StructField("aircraft", T.BinaryType()))
_OTHER = (T.StructField("icao24", T.StringType()),)


def store_days(positions: DataFrame, store: TableStore, group: str, time_col: str = "poll_time") -> None:
    """Sum up each UTC date of ``positions`` per ``group``, ``origin_country`` or
    ``hour``; days stored before are replaced."""
    dated = positions.where(F.col("icao24").isNotNull()).withColumn("analysis_date", utc_date(F.col(time_col)))
    if group == "hour":
        dated = dated.withColumn("hour", utc_hour(F.col(time_col)))
    regular = F.col("icao24").rlike("^[0-9a-f]{6}$")
    address = F.conv("icao24", 16, 10).cast("bigint")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(address)).alias("aircraft")
    count = F.count(F.lit(1)).alias("positions")
    maps = dated.where(regular).groupBy("analysis_date", group, F.bitmap_bucket_number(address).alias("block")).agg(bits, count)
    others = dated.where(~regular).groupBy("analysis_date", group, "icao24").agg(count)
    store.replace_partitions(maps, f"aircraft_by_{group}", ["analysis_date"])
    store.replace_partitions(others, f"other_ids_by_{group}", ["analysis_date"])


def traffic_between(store: TableStore, group: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per ``group``, the distinct aircraft and the position reports from
    ``first`` to ``last``, by default of all days stored."""
    days = F.lit(True)
    if first:
        days &= F.col("analysis_date") >= F.lit(first)
    if last:
        days &= F.col("analysis_date") <= F.lit(last)
    maps = store.read(f"aircraft_by_{group}", _schema(group, *_BITMAP)).where(days)
    blocks = maps.groupBy(group, "block").agg(F.bitmap_count(F.bitmap_or_agg("aircraft")).alias("n"), F.sum("positions").alias("positions"))
    others = store.read(f"other_ids_by_{group}", _schema(group, *_OTHER)).where(days)
    ids = others.groupBy(group, "icao24").agg(F.lit(1).cast("bigint").alias("n"), F.sum("positions").alias("positions"))
    every = blocks.drop("block").unionByName(ids.drop("icao24"))
    return every.groupBy(group).agg(F.sum("n").alias("unique_aircraft"), F.sum("positions").alias("total_positions"))


def country_traffic_range(
    spark: SparkSession, data_dir: str, first: dt.date | None = None, last: dt.date | None = None, store: TableStore | None = None
) -> DataFrame:
    """Country traffic over a range of dates as a whole, from daily bitmaps:
    an aircraft seen on several days counts once."""
    use_utc(spark)
    store = store or TableStore(spark, run_folder(spark, "aircraft-days"))
    store_days(read_table(spark, data_dir, "position_reports"), store, "origin_country")
    return traffic_between(store, "origin_country", first, last)
