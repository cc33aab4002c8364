"""Log-probabilities of texts from a log-bilinear neural model.

The model predicts a word in two steps: its class from the words before it,
then the word from its class.

* All counts come from all training documents.  The most frequent words are
  classes of their own; the others are classed by frequency and by the company
  they keep, that is, the group of the frequent word last seen before them.
* A class vector is predicted as the sum of the vectors of the last four
  words' classes, each weighted by position (log-bilinear).  The model starts
  from the counts of class pairs in all training documents.  Then every task
  trains it in numpy over its documents, with noise-contrastive estimation, and
  the results are averaged.
* Scoring multiplies whole blocks of predicted vectors with all class vectors,
  so every token's log-probability is normalised.

Within a class, words share its probability by add-one counts.  If contexts
told nothing, the score would be the add-one unigram score.  Words too rare
for the broadcast table have one class; their counts are joined on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.staging import staged
from skytrace.llm.words import split_words, word_hashes

# The broadcast table holds the words with at least this share of all tokens.
# There can be no more than 2^21 of them, 35 MB, whatever the corpus's size.
LEAST_SHARE = 2.0**-21
OWN_CLASS = 48
GROUPS = 8
BANDS = 8
ANCHORS = 64
CONTEXT = 4
SIZE = 16
NOISE = 16
BLOCK = 1_024
# Steps and learning rate of the start from class pairs, and the rate of the
# pass over all texts.
START_STEPS, START_RATE, LOCAL_RATE = 200, 0.1, 0.05

RARE, START = 0, 1  # classes of words outside the table, and of the place before a text
CLASSES = 2 + OWN_CLASS + GROUPS * BANDS
_GROUP_MASK = np.uint64(GROUPS - 1)
END = np.uint64(0x5851F42D4C957F2D) & ~_GROUP_MASK


def tokens(text: bytes | None) -> np.ndarray:
    """Word ids (hashes whose lowest bits are free for a group) and the end."""
    return np.append(word_hashes(split_words(text)) & ~_GROUP_MASK, END)


def _look_up(table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``table``, and which words are in it."""
    places = np.minimum(np.searchsorted(table, words), max(len(table) - 1, 0))
    return places, table[places] == words if len(table) else np.zeros(len(words), bool)


def _tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            words = pa.array([tokens(t).tobytes() for t in part.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), words], names=["doc_id", "held_out", "words"])


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(words, np.uint64) for words in batch.column("words").to_pylist()]


def _placed(values: np.ndarray) -> pa.RecordBatch:
    """An array's entries other than 0 as rows, to be summed over all tasks."""
    places = np.flatnonzero(values)
    return pa.RecordBatch.from_arrays([pa.array(places), pa.array(values.ravel()[places].astype(float))], names=["place", "value"])


def _summed(rows: DataFrame, task, *shape: int) -> np.ndarray:
    """The sum of the arrays that ``task`` makes of its share of ``rows``."""
    sums = rows.mapInArrow(task, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    return total


def _common_texts(anchors: np.ndarray):
    """Per pair of anchors: how far they are found in the same texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(anchors), len(anchors)))
        for batch in batches:
            held = np.zeros((len(batch), len(anchors)))
            for row, text in enumerate(_texts(batch)):
                places, known = _look_up(anchors, text)
                held[row] = np.bincount(places[known], minlength=len(anchors)) / len(text)
            held = np.log1p(1000 * held)
            held -= held.mean(axis=1, keepdims=True)
            total += held.T @ held
        yield _placed(total)

    return compare


def anchor_groups(common: np.ndarray) -> np.ndarray:
    """A group for each anchor: words found in the same texts share one
    (k-means, for which the products of all pairs are enough)."""
    length = np.sqrt(np.diag(common)) + 1e-9
    # Rounded, so that the order in which tasks are summed decides no tie.
    alike = np.round(common / length / length[:, None], 9)
    centres = np.eye(len(alike))[:, :1]
    while centres.shape[1] < min(GROUPS, len(alike)):
        centres = np.hstack([centres, np.eye(len(alike))[:, [(alike @ centres).max(axis=1).argmin()]]])
    for _ in range(20):
        group = (alike @ centres).argmax(axis=1)
        members = group[:, None] == np.arange(centres.shape[1])
        centres = np.where(members.any(axis=0), members / np.maximum(members.sum(axis=0), 1), centres)
    return group.astype(np.uint64)


def _grouped_counts(anchors: np.ndarray, groups: np.ndarray):
    """Per batch: tokens by word and group of the last anchor before them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.empty(0, np.uint64)]
            for words in _texts(batch):
                places, known = _look_up(anchors, words)
                last = np.maximum.accumulate(np.where(known, np.arange(len(words)), 0))
                keys.append(words | groups[places[np.append(0, last[:-1])]])
            found, counts = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["key", "tokens"])

    return count


@dataclass(frozen=True)
class LogBilinear:
    """Class vectors for contexts and for targets, a weight per position and
    dimension, and a bias per class."""

    contexts: np.ndarray
    targets: np.ndarray
    positions: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, shares: np.ndarray) -> LogBilinear:
        draw = np.random.default_rng(0).normal(0, 0.3, (2, CLASSES, SIZE)).astype(np.float32)
        return cls(draw[0], draw[1], np.full((CONTEXT, SIZE), 0.5, np.float32), np.log(shares).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in (self.contexts, self.targets, self.positions, self.bias)])

    def with_flat(self, values: np.ndarray) -> LogBilinear:
        parts, start = [], 0
        for part in (self.contexts, self.targets, self.positions, self.bias):
            parts.append(values[start : start + part.size].reshape(part.shape).astype(np.float32))
            start += part.size
        return LogBilinear(*parts)

    def started(self, pairs: np.ndarray) -> LogBilinear:
        """Fitted to ``pairs``, the counts by distance, earlier class and
        class: each earlier class alone predicts the class.  Together they
        predict the mean."""
        parts = [part.astype(float) for part in (self.contexts, self.positions, self.targets, self.bias)]
        contexts, positions, targets, bias = parts
        steepness = [np.full(part.shape, 1e-4) for part in parts]
        shares = pairs / max(pairs.sum(), 1)
        for _ in range(START_STEPS):
            vectors = contexts * positions[:, None]
            scores = vectors @ targets.T + bias
            odds = np.exp(scores - scores.max(axis=2, keepdims=True))
            error = shares - shares.sum(axis=2, keepdims=True) * odds / odds.sum(axis=2, keepdims=True)
            back = error @ targets
            slopes = (back * positions[:, None]).sum(axis=0), (back * contexts).sum(axis=1), np.einsum("ict,ics->ts", error, vectors), error.sum(axis=(0, 1))
            for values, slope, steep in zip(parts, slopes, steepness):
                steep += slope * slope
                values += START_RATE * slope / np.sqrt(steep)
        return self.with_flat(np.concatenate([part.ravel() for part in (contexts, targets, positions / CONTEXT, bias)]))

    def predicted(self, line: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The predicted vectors at ``places`` of a line of classes."""
        weighted = self.contexts * self.positions[:, None]
        return sum(weighted[i].take(line[places - i - 1], axis=0) for i in range(CONTEXT))

    def log_probabilities(self, line: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Natural logarithms, normalised over all classes."""
        out = np.empty(len(places))
        for start in range(0, len(places), BLOCK):
            part = places[start : start + BLOCK]
            scores = self.predicted(line, part) @ self.targets.T
            scores += self.bias
            scores -= scores.max(axis=1, keepdims=True)
            own = scores[np.arange(len(part)), line[part]]
            out[start : start + BLOCK] = own - np.log(np.exp(scores, out=scores).sum(axis=1))
        return out

    def trained(self, line: np.ndarray, places: np.ndarray, shares: np.ndarray, rate: float, seed: int = 0) -> LogBilinear:
        """One pass of noise-contrastive estimation over ``places``: tell each
        true class from NOISE classes drawn by their ``shares``.  Steps shrink
        with the slopes seen so far (Adagrad)."""
        random, model = np.random.default_rng(seed), replace(self, **{k: v.copy() for k, v in vars(self).items()})
        log_noise = np.log(NOISE * shares).astype(np.float32)
        places = random.permutation(places)
        parts = (model.contexts, model.positions, model.targets, model.bias)
        steepness = [np.full(part.shape, 1e-4, np.float32) for part in parts]
        starts = range(0, len(places), BLOCK)
        drawn = random.choice(CLASSES, (len(starts), NOISE), p=shares)
        distances = np.arange(CONTEXT)[:, None]
        for start, noise in zip(starts, drawn):
            part = places[start : start + BLOCK]
            truth, earlier, column = line[part], line[part - distances - 1], np.arange(len(part))
            vector, target = model.predicted(line, part), model.targets.take(truth, axis=0)
            offset = model.bias - log_noise
            true_score = np.einsum("ij,ij->i", vector, target) + offset[truth]
            noise_score = vector @ model.targets[noise].T + offset[noise]
            true_error = 1 / (1 + np.exp(np.clip(true_score, -30, 30)))
            noise_error = -1 / (1 + np.exp(-np.clip(noise_score, -30, 30)))
            back = true_error[:, None] * target + noise_error @ model.targets[noise]
            chosen = np.zeros((CLASSES, len(part)), np.float32)
            chosen[truth, column] = true_error
            slopes = chosen @ vector
            np.add.at(slopes, noise, noise_error.T @ vector)
            shift = chosen.sum(axis=1)
            np.add.at(shift, noise, noise_error.sum(axis=0))
            own = np.zeros((CONTEXT, CLASSES, len(part)), np.float32)
            own[distances, earlier, column] = 1
            gathered = (own.reshape(-1, len(part)) @ back).reshape(CONTEXT, CLASSES, SIZE)
            by_context, by_position = (gathered * model.positions[:, None]).sum(axis=0), (gathered * model.contexts).sum(axis=1)
            for values, slope, steep in zip(parts, (by_context, by_position, slopes, shift), steepness):
                slope = slope / len(part)
                steep += slope * slope
                values += rate * slope / np.sqrt(steep)
        return model


def as_line(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts, a byte per class, as one line of classes with START before each
    of them: the line and the places of tokens."""
    gap = bytes([START]) * CONTEXT
    sizes = np.array([len(t) for t in texts])
    places = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(texts) + 1) * CONTEXT, sizes)
    return np.frombuffer(gap + gap.join(texts), np.uint8), places


@dataclass(frozen=True)
class Vocabulary:
    """The table of frequent words and the totals over all training tokens."""

    words: np.ndarray  # sorted
    counts: np.ndarray
    classes: np.ndarray
    weights: np.ndarray  # per class: add-one counts of its words
    tokens: int
    distinct: int

    @property
    def shares(self) -> np.ndarray:
        return self.weights / self.weights.sum()

    def described(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word its class, its count and whether the table has it."""
        at, known = _look_up(self.words, words)
        if not len(self.words):
            return np.full(len(words), RARE, np.uint8), np.zeros(len(words), np.int64), known
        return np.where(known, self.classes[at], RARE).astype(np.uint8), np.where(known, self.counts[at], 0), known


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """From ``(word, tokens, company)``: the table of words with at least
    ``LEAST_SHARE`` of all tokens."""
    totals = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    table = counts.where(F.col("tokens") >= totals["tokens"] * LEAST_SHARE).toArrow()
    number, company = (table.column(name).to_numpy() for name in ("tokens", "company"))
    words = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, number, company = words[order], number[order], company[order]
    rank = np.empty(len(words), np.int64)
    rank[np.lexsort((words, -number))] = np.arange(len(words))
    # Bands of equal weight in tokens, from frequent to rare.
    before = np.zeros(len(words))
    before[np.argsort(rank)] = np.cumsum(np.sort(number)[::-1]) - np.sort(number)[::-1]
    band = np.minimum(before * BANDS // max(number.sum(), 1), BANDS - 1).astype(np.int64)
    classes = np.where(rank < OWN_CLASS, 2 + rank, 2 + OWN_CLASS + company * BANDS + band).astype(np.uint8)
    weights = np.bincount(classes, weights=number + 1, minlength=CLASSES).astype(float)
    total, distinct = totals["tokens"], totals["distinct"]
    # The rare words' weight, and one for a word never seen.
    weights[RARE] = (total - number.sum()) + (distinct - len(words)) + 1
    return Vocabulary(words, number, classes, np.maximum(weights, 1e-3), total, distinct)


CLASSED = "doc_id bigint, held_out boolean, n_tokens bigint, known bigint, log_counts double, classes binary, rare array<bigint>"


def _classed(shared):
    """Per text: its words' classes, and what the table says of their counts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = _texts(part)
                sizes = np.array([len(t) for t in texts])
                starts = np.cumsum(sizes) - sizes
                classes, counts, known = vocabulary.described(np.concatenate(texts))
                own = [classes[s : s + n].tobytes() for s, n in zip(starts, sizes)]
                rare = [words[~known[s : s + len(words)]].view(np.int64) for s, words in zip(starts, texts)]
                sums = [np.add.reduceat(v, starts) for v in (known.astype(np.int64), np.log10(counts + 1.0))]
                columns = [part.column("doc_id"), part.column("held_out"), pa.array(sizes, pa.int64()), *map(pa.array, sums)]
                columns += [pa.array(own, pa.binary()), pa.array(rare, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in CLASSED.split(", ")])

    return describe


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        texts = batch.column("classes").to_pylist()
        for start in range(0, len(texts), 2_000):
            yield as_line(texts[start : start + 2_000])


def _class_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens by distance, earlier class and class."""
    total = np.zeros((CONTEXT, CLASSES * CLASSES), np.int64)
    for line, places in _lines(batches):
        for i in range(CONTEXT):
            total[i] += np.bincount(line[places - i - 1].astype(np.int64) * CLASSES + line[places], minlength=CLASSES * CLASSES)
    yield _placed(total)


def _local_training(model: LogBilinear, shares: np.ndarray):
    """The model trained over the task's documents, times their tokens, and
    the tokens."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = model, 0
        for line, places in _lines(batches):
            own = own.trained(line, places, shares, LOCAL_RATE, seed=seen)
            seen += len(places)
        yield _placed(np.append(own.flat().astype(float), 1) * seen)

    return train


SCORED = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint, log_counts double, log_model double"


def _scores(model: LogBilinear, weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in SCORED.split(", ")]
        log_weights = np.log10(weights)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                line, places = as_line(part.column("classes").to_pylist())
                sizes = part.column("n_tokens").to_numpy()
                of_class = model.log_probabilities(line, places) / np.log(10) - log_weights[line[places]]
                log_model = pa.array(np.add.reduceat(of_class, np.cumsum(sizes) - sizes))
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names[:-1]), log_model], names=names)

    return score


def text_scores(docs: DataFrame, held_out, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram) and ``score`` (the model), both as log10
    of the whole text's probability.

    ``held_out`` is a boolean column; its rows take no part in training, and a
    null counts as false.  Null and empty texts are a single end."""
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("binary").alias("text")
    )
    texts = staged(rows.mapInArrow(_tokenised, "doc_id bigint, held_out boolean, words binary"), "words")
    training = texts.where(~F.col("held_out")).select("words")

    def word_counts(anchors: np.ndarray, groups: np.ndarray) -> DataFrame:
        return training.mapInArrow(_grouped_counts(anchors, groups), "key bigint, tokens bigint").groupBy("key").agg(F.sum("tokens").alias("tokens"))

    frequent = word_counts(np.empty(0, np.uint64), np.zeros(1, np.uint64)).orderBy(F.desc("tokens"), "key").limit(ANCHORS).toArrow()
    anchors = np.sort(frequent.column("key").to_numpy().view(np.uint64)) if len(frequent) else np.array([END])
    keyed = word_counts(anchors, anchor_groups(_summed(training, _common_texts(anchors), len(anchors), len(anchors))))
    word = F.col("key").bitwiseAND(F.lit(-GROUPS)).alias("word")
    group = F.col("key").bitwiseAND(F.lit(GROUPS - 1))
    company = F.max(F.col("tokens") * GROUPS + group).bitwiseAND(F.lit(GROUPS - 1))
    counts = staged(keyed.groupBy(word).agg(F.sum("tokens").alias("tokens"), company.alias("company")), "word-counts")

    vocabulary = build_vocabulary(counts)
    classed = texts.mapInArrow(_classed(spark.sparkContext.broadcast(vocabulary)), CLASSED)
    classed = staged(classed.withColumn("row", F.monotonically_increasing_id()), "word-classes")
    training = classed.where(~F.col("held_out")).select("classes")
    model = LogBilinear.initial(vocabulary.shares).started(_summed(training, _class_pairs, CONTEXT, CLASSES, CLASSES))
    trained = _summed(training, _local_training(model, vocabulary.shares), model.flat().size + 1)
    if trained[-1]:
        model = model.with_flat(trained[:-1] / trained[-1])

    scored = staged(classed.drop("rare").mapInArrow(_scores(model, vocabulary.weights), SCORED), "scores")
    rare = classed.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    found = rare.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("tokens") + 1)).alias("rare_counts")
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_counts", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))).alias("base_score"),
        (log_counts + F.col("log_model")).alias("score"),
    )
