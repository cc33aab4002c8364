"""Batches of similar length with the least padding.

Texts become token counts; texts beyond ``max_tokens`` are cut into pieces of
that length and a rest, so every token has a place.  From the histogram of
all piece lengths, dynamic programming chooses the bucket boundaries for which
padding every piece up to its bucket's boundary adds the fewest tokens.
Within a bucket, as many pieces as fit the token budget form a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.numbering import numbered
from skytrace.llm.staging import staged
from skytrace.llm.tokens import encoder, rank_file

MAX_TOKENS = 8_192
BUCKETS = 16
TOKEN_BUDGET = 65_536
# Boundaries are multiples of this, which bounds the histogram's size too.
STEP = 8


def bucket_boundaries(counts: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """The ascending boundaries, ``buckets`` at most and the longest length
    among them, that minimise the padded total of ``length -> count``."""
    lengths = np.array(sorted(counts), np.int64)
    if len(lengths) == 0:
        return []
    below = np.concatenate([[0], np.cumsum([counts[n] for n in lengths.tolist()])])
    # best[j]: least padded total of the j shortest lengths with the buckets so far.
    best = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    choices = []
    for _ in range(min(buckets, len(lengths))):
        cost = best[:-1, None] + (below[None, 1:] - below[:-1, None]) * lengths[None, :].astype(float)
        cost[np.tril_indices(len(lengths), -1)] = np.inf
        choices.append(cost.argmin(axis=0))
        best = np.concatenate([[0.0], cost.min(axis=0)])
    end, boundaries = len(lengths), []
    for choice in reversed(choices):
        if end == 0:
            break
        boundaries.append(int(lengths[end - 1]))
        end = int(choice[end - 1])
    return boundaries[::-1]


def _token_counts(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        for batch in batches:
            sizes = [len(coder.encode(text)) // 2 + 1 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], names=["doc_id", "tokens"])

    return count


def _rounded(length: Column) -> Column:
    return (F.ceil(length / STEP) * STEP).cast("int")


def packed_batches(
    docs: DataFrame,
    tokenizer: str | None = None,
    max_tokens: int = MAX_TOKENS,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per piece of a text: ``doc_id``, ``piece`` (from 0), ``start`` (its
    first token), ``n_tokens``, ``bucket_tokens`` (the length it is padded
    to), ``batch`` (from 0 within the bucket) and ``batch_row``.

    Each text ends with one end token, so null and empty texts are one piece
    of one token.  Repeated rows are packed each.  ``tokenizer`` is the path
    of a rank file."""
    if token_budget < max_tokens:
        raise ValueError("a batch must hold at least one piece of max_tokens")
    counted = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _token_counts(tokenizer or rank_file()), "doc_id bigint, tokens bigint"
    )
    last = F.floor((F.col("tokens") - 1) / max_tokens).cast("int")
    pieces = staged(
        counted.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
            "doc_id",
            "piece",
            (F.col("piece").cast("bigint") * max_tokens).alias("start"),
            F.least(F.lit(max_tokens), F.col("tokens") - F.col("piece").cast("bigint") * max_tokens).cast("int").alias("n_tokens"),
        ),
        "pieces",
    )
    histogram = pieces.groupBy(_rounded(F.col("n_tokens")).alias("length")).count().collect()
    boundaries = bucket_boundaries({row["length"]: row["count"] for row in histogram}, buckets)
    bucket = F.array_min(F.filter(F.array(*map(F.lit, boundaries or [STEP])), lambda b: b >= F.col("n_tokens")))
    rows = numbered(pieces.withColumn("bucket_tokens", bucket), "bucket_tokens", "place", "batches")
    per_batch = F.floor(F.lit(token_budget) / F.col("bucket_tokens"))
    return rows.select(
        "doc_id", "piece", "start", "n_tokens", "bucket_tokens",
        F.floor(F.col("place") / per_batch).alias("batch"),
        (F.col("place") % per_batch).cast("int").alias("batch_row"),
    )
