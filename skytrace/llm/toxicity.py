"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after the other.  Each model sees a text's
features and the probabilities of the categories before it.  In training,
those probabilities come from models that did not see the text (out-of-fold
predictions), so later models learn how far to trust earlier ones.

Features are whole words and their first four and six letters, which also
catches inflected forms that training never saw.  The model is fitted on at
most ``SAMPLE`` labelled texts, taken by hash, and the ``FEATURES`` features
that tell the categories apart best; every text is scored in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.staging import staged

SAMPLE = 10_000
FEATURES = 256
FOLDS = 4
LEAST_TEXTS = 5
PREFIXES = (4, 6)
MEMORY = 300_000
_EDGES = re.compile(r"^\W+|\W+$")


def word_features(word: str) -> tuple[int, ...]:
    """Signed 64-bit features of a word: itself and its beginnings."""
    core = _EDGES.sub("", word).lower()
    if not core:
        return ()
    forms = [core, *(core[:n] + "*" for n in PREFIXES if len(core) >= n)]
    return tuple(xxhash.xxh3_64_intdigest(form) - (1 << 63) for form in forms)


class _Known(dict):
    """Word -> columns of its features in the model."""

    def __init__(self, columns: dict[int, int]):
        super().__init__()
        self.columns = columns

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.columns[f] for f in word_features(word) if f in self.columns)
        if len(self) < MEMORY:
            self[word] = found
        return found

    def of(self, text: str | None) -> list[int]:
        return sorted({column for word in set((text or "").split()) for column in self[word]})


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_linear(rows: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 8) -> np.ndarray:
    """Logistic regression weights, the last one for the constant, by
    Newton's method."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = _logistic(rows @ weights.astype(rows.dtype))
        spread = np.maximum(chance * (1 - chance), 1e-6)[:, None].astype(rows.dtype)
        slope = rows.T @ (target - chance).astype(rows.dtype) - penalty * weights
        change = np.linalg.solve((rows.T @ (rows * spread)).astype(float) + penalty * np.eye(len(weights)), slope)
        weights += change
        if np.abs(change).max() < 1e-3:
            break
    return weights


@dataclass(frozen=True)
class ToxicityChain:
    """Categories in order, the model columns of features, and per category
    the weights for features, earlier probabilities and the constant."""

    categories: tuple[str, ...]
    columns: dict[int, int]
    weights: tuple[np.ndarray, ...]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        for weights in self.weights:
            rows = np.hstack([rows, _logistic(rows @ weights[:-1] + weights[-1])[:, None]])
        return rows[:, len(self.columns) :]


def fit_chain(rows: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Weights of the chain for 0/1 ``targets``, one column per category."""
    folds = np.arange(len(rows)) % FOLDS
    models = []
    for target in targets.T:
        models.append(fit_linear(rows, target))
        held_out = np.zeros(len(rows))
        for fold in range(FOLDS):
            weights = fit_linear(rows[folds != fold], target[folds != fold])
            held_out[folds == fold] = _logistic(rows[folds == fold] @ weights[:-1] + weights[-1])
        rows = np.hstack([rows, held_out[:, None].astype(rows.dtype)])
    return tuple(models)


def _feature_counts(categories: Sequence[str]):
    """Per batch: each feature's texts, in all and by category."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = np.array([batch.column(c).to_pylist() for c in categories], np.int64)
            found = [
                np.array(sorted({f for word in set((text or "").split()) for f in word_features(word)}), np.int64)
                for text in batch.column("text").to_pylist()
            ]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            features, at = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_inverse=True)
            counts = [np.bincount(at, weights=w, minlength=len(features)).astype(np.int64) for w in (np.ones(len(rows)), *targets[:, rows])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (features, *counts)], names=["feature", "texts", *categories])

    return count


def _present(columns):
    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(columns)
        for batch in batches:
            found = pa.array([known.of(text) for text in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            rest = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([found, *map(batch.column, rest)], names=["found", *rest])

    return present


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], doc_id: str = "doc_id", text: str = "text") -> ToxicityChain:
    """Fit the chain for the 0/1 columns ``categories`` of ``labels``.

    A document labelled more than once has a category if any label says so;
    labels with a null are left out.  Without usable labels, every text gets
    probability one half."""
    known = labels.select(F.col(doc_id).alias("doc_id"), *(F.col(c).cast("int").alias(c) for c in categories)).dropna()
    sample = known.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in categories))
    # SAMPLE rows at most, so the broadcast has a fixed bound.
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(sample), "doc_id")
    texts = staged(texts.select("text", *categories), "labelled")
    fields = ", ".join(f"{c} bigint" for c in categories)
    counts = texts.mapInArrow(_feature_counts(categories), f"feature bigint, texts bigint, {fields}")
    totals = texts.agg(F.count(F.lit(1)).alias("texts"), *(F.sum(c).alias(c) for c in categories)).first()
    size = max(totals["texts"], 1)

    def deviation(category: str):
        """Standard deviations between expected and seen texts of a category."""
        share = (totals[category] or 0) / size
        expected = F.col("texts") * share
        return F.abs(F.col(category) - expected) / F.sqrt(expected * (1 - share) + 1)

    summed = counts.groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("texts", *categories))).where(F.col("texts") >= LEAST_TEXTS)
    summed = staged(summed, "features")
    chosen: dict[int, int] = {}
    for category in categories:
        best = summed.orderBy(deviation(category).desc(), "feature").limit(FEATURES // len(categories))
        for row in best.select("feature").collect():
            chosen.setdefault(row["feature"], len(chosen))
    examples = texts.mapInArrow(_present(chosen), f"found array<int>, {', '.join(f'{c} int' for c in categories)}").toPandas()
    rows = np.zeros((len(examples), len(chosen)), np.float32)
    for row, found in enumerate(examples["found"]):
        rows[row, np.asarray(found, np.int64)] = 1
    if not len(rows):
        return ToxicityChain(tuple(categories), {}, tuple(np.zeros(i + 1) for i in range(len(categories))))
    return ToxicityChain(tuple(categories), chosen, fit_chain(rows, examples[list(categories)].to_numpy(float)))


def scored(docs: DataFrame, chain: ToxicityChain, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``: a struct of one probability per category.
    Null and empty texts have no features and get the chain's base rates.  A
    column ``toxicity`` that ``docs`` has already is replaced."""
    model = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chain, known = model.value, _Known(model.value.columns)
        for texts in batches:
            rows = np.zeros((len(texts), len(chain.columns)), np.float32)
            for row, value in enumerate(texts):
                rows[row, known.of(value)] = 1
            yield pd.DataFrame(chain.predict(rows), columns=list(chain.categories))

    return docs.withColumn("toxicity", probabilities(F.col(text)))


def without_toxic(docs: DataFrame, chain: ToxicityChain, category: str, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose probability of ``category`` reaches
    ``threshold``.  Columns may have any name."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return scored(rows, chain).where(F.col("toxicity")[category] < threshold).select("row.*")
