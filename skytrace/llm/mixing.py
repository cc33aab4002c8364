"""Mixing sources to target weights by weighted fair queueing.

Each source has a share of the mix.  Its documents wait in a shuffled queue, and
a document's virtual finish time is the number of words of its source up to its
end, divided by the source's target.  In the order of these times, every source
advances at its weight, so a cut anywhere leaves the mix in proportion; the cut
comes where the words reach the total budget.  A source smaller than its share
is queued again, up to ``repeats`` times, and what it cannot fill goes to the
others by weight.

Queues are ordered by range partitioning and summed up task by task, so one
source may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.staging import staged
from skytrace.operators.ranking import global_rank

WORD = r"[^\x20\x09-\x0D]+"


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        running = total + np.cumsum(batch.column("size").to_numpy())
        if len(running):
            total = int(running[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(running, pa.int64())], names=[*batch.schema.names, "running"])


def with_running_total(rows: DataFrame, order: Sequence[Column], job: str) -> DataFrame:
    """``rows`` stored in ``order``, with ``running``, the sum of ``size`` up to
    each row, and ``place``, which grows in this order."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, running bigint"
    summed = ordered.mapInArrow(_sum_up, schema)
    summed = staged(summed.withColumn("task", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), job)
    # One row per task: bounded by the number of tasks, not the data.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = summed.groupBy("task").agg(F.sum("size").alias("words"))
    offsets = tasks.select("task", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    return summed.join(F.broadcast(offsets), "task").withColumn("running", F.col("running") + F.col("before")).drop("task", "before")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``: the words each
    gives.  In code-point order, null last, sources take ``weights`` in turn;
    together they give ``share`` of all words, none more than ``repeats`` times
    its own."""
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()])
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.col("rank") - 1, F.lit(len(weights))))
    shares = ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * repeats).alias("most"))
    budget = share * (shares.agg(F.sum("source_size")).first()[0] or 0)
    # Words per unit of weight: it rises while sources that are full leave their share to the rest.
    level, full = 0.0, -1
    while True:
        is_full = F.col("most") <= F.col("weight") * level
        words, weights_left, count = shares.agg(
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0)), F.sum(F.when(~is_full, F.col("weight"))), F.count_if(is_full)
        ).first()
        if count == full or not weights_left:
            break
        level, full = (budget - words) / weights_left, count
    return shares.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def scheduled(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``source``, ``size`` (words), the
    ``keep`` columns, ``source_size``, ``target``, ``finish`` (virtual finish
    times of its ``repeats`` turns) and ``copies``, the turns within the budget.

    Reruns agree.  A null text has no words; documents without words are in the
    mix as soon as their turn comes.  Null is a source of its own; repeated rows
    are documents of their own; no rows give an empty result."""
    counted = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(doc_id, text).alias("shuffled"),
        *keep,
    )
    # Range partitioning reads its input twice; the texts are counted once.
    sized = staged(counted, "sizes")
    queue = with_running_total(sized, [F.col(c) for c in ("source", "shuffled", "doc_id", "size")], "queues").drop("shuffled")
    sources = queue.groupBy("source").agg(F.sum("size").alias("source_size"), F.min(F.col("running") - F.col("size")).alias("start"))
    targets = staged(source_targets(sources.select("source", "source_size"), weights, share, repeats), "targets")
    known = targets.join(sources.select(F.col("source").alias("__source"), "start"), F.col("source").eqNullSafe(F.col("__source")))
    known = known.select("__source", "source_size", "target", "start")
    waiting = queue.join(known, F.col("source").eqNullSafe(F.col("__source"))).withColumn("passed", F.col("running") - F.col("start"))
    turns = F.array(*(F.coalesce(F.try_divide(F.col("passed") + turn * F.col("source_size"), "target"), F.lit(0.0)) for turn in range(repeats)))
    timed = staged(waiting.select("doc_id", "source", "size", *keep, "source_size", "target", "place", turns.alias("finish")), "finish-times")

    budget = share * (targets.agg(F.sum("source_size")).first()[0] or 0)
    items = timed.select("size", "place", F.explode("finish").alias("time"))
    merged = with_running_total(items.withColumnRenamed("place", "turn"), [F.col("time"), F.col("turn")], "merged")
    cut = merged.where(F.col("running") > budget).agg(F.min(F.struct("time", "turn"))).first()[0]
    if cut is None:
        return timed.withColumn("copies", F.lit(repeats)).drop("place")
    in_mix = F.filter("finish", lambda t: (t < cut.time) | ((t == cut.time) & (F.col("place") < cut.turn)))
    return timed.withColumn("copies", F.size(in_mix)).drop("place")


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document once per turn within the budget, with all
    its columns and ``finish_time``, stored in the order of these times.
    ``options`` are those of :func:`scheduled`."""
    rows = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    plan = scheduled(rows, keep=["__row"], **options)
    turns = plan.select("__row", F.explode(F.slice("finish", F.lit(1), F.col("copies"))).alias("finish_time"))
    mixed = rows.join(turns, "__row").repartitionByRange("finish_time", "__row").sortWithinPartitions("finish_time", "__row")
    return staged(mixed.drop("__row"), "mixture")
