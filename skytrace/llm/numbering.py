"""Gapless row numbers within groups, without one task per group.

Rows are staged with the task that wrote them.  A row's number is its place
among its group's rows of the same task, plus the group's rows of all earlier
tasks, so a group of any size is numbered by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.staging import staged


def numbered(df: DataFrame, group: str, out: str, job: str) -> DataFrame:
    """``df`` with ``out``: 0, 1, 2, ... within each value of ``group``."""
    rows = staged(
        df.withColumn("__task", F.spark_partition_id()).withColumn("__place", F.monotonically_increasing_id()), job
    )
    within = Window.partitionBy("__task", group)
    counts = rows.groupBy("__task", group).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__task", group, F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset"))
    placed = rows.withColumn("__row", F.row_number().over(within.orderBy("__place")) - 1)
    return (
        placed.join(offsets, ["__task", group])
        .withColumn(out, (F.col("__offset") + F.col("__row")).cast("bigint"))
        .select(*df.columns, out)
    )
