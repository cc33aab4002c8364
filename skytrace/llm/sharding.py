"""Balanced shards by longest-processing-time scheduling.

Documents with equal texts stay together.  The groups, largest first, go to
the shard with the least bytes so far, taken from a heap.  Only groups that
matter one by one enter the heap by themselves: those of at least one
``GRAINS``-th of an even shard, of which there can be ``shards * GRAINS`` at
most.  All smaller groups are joined by hash into ``BUNDLES`` bundles, which
enter the heap like groups.  So the driver's work has a fixed bound at any
input size, and shards differ by no more than their smallest unit.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.numbering import numbered
from skytrace.llm.staging import staged

GRAINS = 2_000
BUNDLES = 16_384


def least_loaded(units: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Unit -> shard for ``(unit, bytes)`` pairs, largest first, ties by unit."""
    heap = [(0, shard) for shard in range(shards)]
    placement = {}
    for unit, size in sorted(units, key=lambda u: (-u[1], u[0])):
        load, shard = heap[0]
        placement[unit] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placement


def balanced_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    one), ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 within the
    shard).  A null text counts as an empty one; repeated rows each have a
    slot, in the same shard; an empty table gives an empty result."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    sized = staged(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(body) + 1).cast("bigint").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.unhex(F.md5(body)).alias("group"),
        ),
        "sizes",
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = sized.groupBy("group").agg(F.sum("size").alias("size"))
    large = staged(groups.where(F.col("size") * shards * GRAINS >= total), "large-groups")
    # Groups get numbers from BUNDLES on; the table is bounded as above.
    large_keys = [bytes(row["group"]) for row in large.select("group").orderBy("group").toLocalIterator()]
    unit_of_large = sized.sparkSession.createDataFrame(
        [(key, BUNDLES + i) for i, key in enumerate(large_keys)], "group binary, large int"
    )
    bundle = F.pmod(F.xxhash64("group"), F.lit(BUNDLES)).cast("int")
    united = sized.join(F.broadcast(unit_of_large), "group", "left").withColumn("unit", F.coalesce("large", bundle))
    loads = [(row["unit"], row["size"]) for row in united.groupBy("unit").agg(F.sum("size").alias("size")).collect()]
    placement = sized.sparkSession.createDataFrame(list(least_loaded(loads, shards).items()), "unit int, shard int")
    placed = united.join(F.broadcast(placement), "unit").select("doc_id", "size", "text_crc32", "shard")
    return numbered(placed, "shard", "slot", "shards")
