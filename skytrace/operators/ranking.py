"""Ranks over a global order without funnelling the rows into one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Here the rows are range-partitioned and sorted on the order
keys, each row's position within its partition comes from
``monotonically_increasing_id`` (partition id in the upper bits, row number
in the lower 33 bits), and each partition's offset is the running total of
the partition sizes -- a table with one row per partition.  The sorted rows are
stored once, so that rows and offsets come from the same partitions: range
bounds are sampled, and a second run of the exchange could choose others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.session import run_folder

_ID = "_rank_id"
_PART = "_rank_part"
_POS = "_rank_pos"
_ROW_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order``, which must
    be a total order (end it with a unique column)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ided = (
        ranged.withColumn(_ID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_ID), _ROW_BITS))
        .withColumn(_POS, F.col(_ID).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    path = run_folder(df.sparkSession, "ranked")
    ided.write.parquet(path)
    ided = df.sparkSession.read.schema(ided.schema).parquet(path)
    # One row per partition: bounded by the partition count, not the data.
    sizes = ided.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(_PART, "_offset")
    ranked = ided.join(F.broadcast(offsets), _PART)
    return ranked.withColumn(out, (F.col("_offset") + F.col(_POS) + 1).cast("int")).drop(
        _ID, _PART, _POS, "_offset"
    )
