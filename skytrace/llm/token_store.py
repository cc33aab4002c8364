"""Token sequences stored in training order.

Texts are encoded, each closed by an end token, and cut into sequences of
equal length.  A keyed Feistel network permutes the sequence numbers: it is a
permutation of the next larger power of four, and numbers that fall outside
the table walk on through it until they fall inside.  So each sequence has one
slot of the training order, found without a table of random numbers.  Range
partitions write the shards: shard ``k`` holds the slots from ``k *
SHARD_ROWS`` on, in order and of equal byte length, so training reads files in
sequence and resumes at any slot.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.llm.staging import staged
from skytrace.llm.tokens import encoder, rank_file
from skytrace.llm.words import mix

SEQUENCE_TOKENS = 2_048
SHARD_ROWS = 4_096
ROUNDS = 4

SEQUENCES = "task int, place bigint, doc_ids array<bigint>, n_tokens int, tokens binary"
INDEX = "slot bigint, shard int, doc_ids array<bigint>, n_tokens int"
# Every record is closed by this byte, which Spark's text writer puts there.
CLOSED_BY = "\n"


def training_slots(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of ``range(size)`` takes each number."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    slots = np.asarray(numbers, np.uint64).copy()
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & low
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & low)
        slots[outside] = left << half | right
        outside = slots >= np.uint64(size)
    return slots.astype(np.int64)


def _sequences(path: str, length: int):
    """Consecutive texts of a task as one stream of tokens, cut every
    ``length`` tokens; the end token fills up the last sequence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task = encoder(path), TaskContext.get().partitionId()
        end = int(coder.end).to_bytes(2, "little")
        stride, place = 2 * length, 0
        waiting, ids, rows = bytearray(), [], []

        def batch_of(rows):
            columns = zip(*rows)
            types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["task", "place", "doc_ids", "n_tokens", "tokens"]
            )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                waiting += coder.encode(text) + end
                ids.append(doc_id)
                start = 0
                while len(waiting) - start >= stride:
                    rows.append((task, place, ids, length, bytes(waiting[start : start + stride])))
                    place, start = place + 1, start + stride
                    ids = [doc_id] if len(waiting) > start else []
                del waiting[:start]
                if len(rows) >= 2_000:
                    yield batch_of(rows)
                    rows = []
        if waiting:
            rows.append((task, place, ids, len(waiting) // 2, bytes(waiting) + end * (length - len(waiting) // 2)))
        if rows:
            yield batch_of(rows)

    return cut


def _dealt(size: int, key: int):
    """Each sequence's slot and shard, and its tokens packed for the way."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for batch in batches:
            slots = training_slots(batch.column("number").to_numpy(), size, key)
            packed = pa.array([packer.compress(tokens) for tokens in batch.column("tokens").to_pylist()], pa.binary())
            columns = [pa.array(slots), pa.array((slots // SHARD_ROWS).astype(np.int32)), packed]
            yield pa.RecordBatch.from_arrays(columns, names=["slot", "shard", "packed"])

    return deal


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = zstandard.ZstdDecompressor()
    for batch in batches:
        tokens = pa.array([reader.decompress(packed) for packed in batch.column("packed").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("slot"), batch.column("shard"), tokens], names=["slot", "shard", "tokens"])


def write_training_order(
    docs: DataFrame,
    store: str,
    tokenizer: str | None = None,
    key: int = 0,
    length: int = SEQUENCE_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write the sequences of all texts into the new folder ``store``.

    Null and empty texts are a single end token; repeated rows are all
    written.  An empty table writes an empty store."""
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    sequences = staged(texts.mapInArrow(_sequences(tokenizer or rank_file(), length), SEQUENCES), "sequences")
    # One row per task that cut sequences.
    tasks = sequences.groupBy("task").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tasks.select("task", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    size = sequences.count()

    @F.pandas_udf("bigint")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(training_slots(numbers.to_numpy(), size, key))

    numbered = sequences.join(F.broadcast(offsets), "task").withColumn("number", F.col("offset") + F.col("place"))
    index = numbered.select(slot("number").alias("slot"), "doc_ids", "n_tokens")
    index.withColumn("shard", F.floor(F.col("slot") / SHARD_ROWS).cast("int")).write.parquet(posixpath.join(store, "index"))
    # Each shard is one partition, which writes one file.
    dealt = numbered.select("number", "tokens").mapInArrow(_dealt(size, key), "slot bigint, shard int, packed binary")
    together = dealt.repartitionById(max(1, -(-size // SHARD_ROWS)), "shard").mapInArrow(_unpacked, "slot bigint, shard int, tokens binary")
    records = together.withColumn("value", F.col("tokens").cast("string")).sortWithinPartitions("shard", "slot")
    shards = records.select("value", "shard").write.option("lineSep", CLOSED_BY).partitionBy("shard")
    shards.text(posixpath.join(store, "shards"), compression="none")


def slot_place(slot: int, length: int = SEQUENCE_TOKENS) -> tuple[int, int, int]:
    """Where a slot's tokens are: its shard, the first byte and their number."""
    stride = 2 * length
    return slot // SHARD_ROWS, slot % SHARD_ROWS * (stride + len(CLOSED_BY)), stride


def _cut_shards(first_slot: int, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = slot_place(1, length)[1]
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                records, start = content.as_py(), shard * SHARD_ROWS
                slots = range(max(first_slot, start), start + len(records) // stride)
                places = (slot_place(slot, length)[1] for slot in slots)
                tokens = pa.array([records[at : at + 2 * length] for at in places], pa.binary())
                columns = [pa.array(slots, pa.int64()), pa.array([shard] * len(slots), pa.int32()), tokens]
                yield pa.RecordBatch.from_arrays(columns, names=["slot", "shard", "tokens"])

    return cut


def read_training_order(spark: SparkSession, store: str, first_slot: int = 0, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The stored sequences from ``first_slot`` on: ``slot``, ``shard`` and
    ``tokens``, little-endian 16-bit ids.  Earlier shards are not opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(posixpath.join(store, "shards"))
    if "shard" not in files.columns:  # an empty store
        files = files.withColumn("shard", F.lit(0))
    wanted = files.where(F.col("shard") >= first_slot // SHARD_ROWS).select("shard", "content")
    return wanted.mapInArrow(_cut_shards(first_slot, length), "slot bigint, shard int, tokens binary")


def read_index(spark: SparkSession, store: str) -> DataFrame:
    """``slot``, ``shard``, ``doc_ids`` and ``n_tokens`` of every sequence."""
    return spark.read.schema(INDEX).parquet(posixpath.join(store, "index"))
