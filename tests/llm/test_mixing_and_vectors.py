"""Source mixing, hard negatives, whitening and neighbour search on made-up
rows, against direct computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrace.llm import hard_negatives, mixing, neighbours, whitening
from skytrace.llm.vectors import is_finite


@pytest.fixture(scope="module")
def texts(spark):
    draw = np.random.default_rng(3)
    rows = [(i, "word " * int(draw.integers(0, 60)), ("b", "a", None, "c", "a", "a", "é")[i % 7], "clash", i) for i in range(700)]
    rows += [(1, rows[1][1], "a", "clash", 1), (None, None, None, None, None), (900, "  \x0b\n", "a", None, 2), (901, "long " * 400_000, "z", None, 3)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string, place int").repartition(5)


def test_every_source_gives_its_target(texts):
    plan = mixing.scheduled(texts).collect()
    assert len(plan) == texts.count()
    words = {row.source: row.source_size for row in plan}
    weight = dict(zip(sorted(words, key=lambda s: (s is None, s)), (3, 1, 2) * 3))
    target, full, budget = {}, set(), 1.5 * sum(words.values())
    while True:  # sources above twice their size are set to it, and the rest is shared again
        left = budget - sum(2 * words[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in words if o not in full) for s in words if s not in full}
        more = {s for s in share if share[s] > 2 * words[s]}
        if not more:
            break
        full |= more
    target = share | {s: 2 * words[s] for s in full}
    longest = max(row.size for row in plan if row.source != "z")
    for source, size in words.items():
        rows = [row for row in plan if row.source == source]
        assert size == sum(row.size for row in rows) and all(0 <= row.copies <= 2 for row in rows)
        assert rows[0].target == pytest.approx(target[source])
        near = longest if source != "z" else size
        assert abs(sum(row.size * row.copies for row in rows) - target[source]) <= 2 * near
    again = mixing.scheduled(texts.repartition(3)).select("doc_id", "size", "copies").collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in [type(again[0])(doc_id=r.doc_id, size=r.size, copies=r.copies) for r in plan])


def test_a_mixture_holds_the_documents_in_the_order_of_their_turns(texts, spark):
    docs = texts.where("source != 'z' or source is null").drop("size")
    mixed, plan = mixing.mixture(docs), mixing.scheduled(docs)
    assert mixed.columns == [*docs.columns, "finish_time"]
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]
    # Halfway, the sources have given half of their targets.
    half = {r.source: r.n for r in mixed.where("finish_time <= 0.5").groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).collect()}
    for row in plan.select("source", "target").distinct().collect():
        assert abs(half[row.source] - row.target / 2) <= 60
    nothing = docs.where("false")
    assert mixing.scheduled(nothing).count() == 0 and mixing.mixture(nothing).count() == 0
    blank = mixing.scheduled(docs.limit(3).withColumn("text", F.lit(None).cast("string"))).collect()
    assert [r.size for r in blank] == [0, 0, 0]


def _mined_directly(ids, labels, vectors, anchors) -> set[tuple]:
    found = set()
    for a in anchors:
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        positives = [i for i in order if labels[i] == labels[a] and ids[i] != ids[a]][:5]
        for p in positives:
            window = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            found |= {(int(ids[a]), int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i])) for rank, i in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("kind", ["even", "copies", "few dimensions", "negative"])
def test_hard_negatives_equal_a_direct_search(spark, kind):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(900, 24)) * np.exp(-np.arange(24) / 8) * 40
    if kind == "copies":
        vectors[100:500] = vectors[7]
    if kind == "few dimensions":
        vectors = draw.integers(-3, 4, (900, 3))
    if kind == "negative":
        vectors = np.vstack([-np.abs(vectors[:450]), np.abs(vectors[450:])])
    vectors = np.floor(vectors).astype(int)
    ids, labels = np.arange(900), draw.integers(0, 4, 900)
    labels[3] = 99  # alone with its label
    rows = [(int(i), int(label), v.tolist()) for i, label, v in zip(ids, labels, vectors)]
    odd = [rows[8], (None, 1, [1] * 24), (2_000, None, [1] * 24), (2_010, 1, None), (2_020, 1, [None] * 24), (2_030, 1, []), (2_040, 1, [5, 5])]
    table = hard_negatives.usable_rows(spark.createDataFrame(rows + odd, "vec_id bigint, label int, vector array<bigint>"))
    found = [tuple(r)[:4] + tuple(r)[4:] for r in hard_negatives.mine(table, F.col("id") % 40 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _mined_directly(ids, labels, vectors, range(0, 900, 40))
    assert hard_negatives.mine(table.where("false"), F.lit(True)).count() == 0


def test_threshold_search_misses_no_pair():
    draw = np.random.default_rng(6)
    rows, anchors = np.floor(draw.normal(size=(2, 500, 40)) * np.exp(-np.arange(40) / 5) * 100)
    index = hard_negatives.ShardIndex(np.arange(500), np.zeros(500, int), rows)
    for share in (-1.0, 0.0, 0.2, 0.6, 2.0):
        least = np.full(500, share * 20_000)
        anchor, row, score = index.reaching(anchors, least)
        exact = anchors @ rows.T
        assert set(zip(anchor.tolist(), row.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(exact >= least[:, None]))))
        assert (score == exact[anchor, row]).all()


@pytest.mark.parametrize("spectrum", [np.exp(-np.arange(40) / 4), np.ones(40), np.repeat([9, 4, 1, 0], 10), np.zeros(40)])
def test_components_are_those_of_a_direct_solver(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(40, 40)))[0]
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_components(matrix, 32)
    want = np.sort(spectrum[spectrum > 1e-9])[::-1][:32]
    assert np.allclose(values, want, rtol=1e-9) and np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * (1 + spectrum.max()))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    for shift in (-1.0, 0.5, 2.0, 20.0):
        assert whitening.count_below(matrix, shift) == (spectrum < shift).sum()


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    points = np.random.default_rng(7).normal(size=(400, 6)) @ np.diag([9, 5, 3, 2, 1, 0])
    rows = [(i, p) for i, p in enumerate(points.tolist())] + [(3, points[3].tolist()), (None, [1.0] * 5 + [0.0])]
    odd = [(500, None), (501, []), (502, [None] * 6), (503, [float("inf")] * 6), (504, [float("nan")] * 6), (505, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    usable = whitening.usable_vectors(table)
    assert usable.count() == len(rows) + 1 and table.where(~is_finite("embedding")).count() == 5
    found = whitening.whitened(usable).collect()
    assert len(found) == len(rows) * 5 and {r.n for r in found} == {len(rows)}
    white = np.array([r.whitened for r in found]).reshape(-1, 5)
    assert np.abs(white.T @ white / len(white) - np.eye(5)).max() < 1e-9 and found[0].identity_error < 1e-9
    given = np.array([r[1] for r in rows])
    variance = np.linalg.eigvalsh(np.cov(given.T, bias=True))[::-1]
    assert [r.explained for r in found[:5]] == pytest.approx(variance[:5] / variance.sum())
    whole = whitening.whitened(usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64) + 1_000_000))).first()
    steps = np.floor(given * 64).astype(int) + 1_000_000
    assert whole.deviation == ((len(steps) * steps[0] - steps.sum(axis=0)) ** 2).sum()
    same = spark.createDataFrame([(1, [2.0, 2.0]), (2, [2.0, 2.0])], "id bigint, vector array<double>")
    assert whitening.whitened(same).count() == 0 and whitening.whitened(same.where("false")).count() == 0


def _tied_inputs():
    draw = np.random.default_rng(1)
    yield "binary", draw.integers(0, 2, (600, 12))
    yield "small whole numbers", draw.integers(-2, 3, (2_000, 8))
    yield "tight clusters", np.repeat(draw.normal(size=(40, 16)), 200, axis=0) + draw.normal(size=(8_000, 16)) * 1e-4


@pytest.mark.parametrize("name, points", list(_tied_inputs()))
def test_searches_end_among_equally_near_vectors(name, points):
    unit = neighbours._unit(np.unique(points[(points != 0).any(axis=1)].astype(float), axis=0))
    steps = [0]

    class Counted(np.ndarray):
        """Edges that count how often a search follows them."""

        def __getitem__(self, key):
            steps[0] += 1
            assert steps[0] <= len(unit), "more steps than nodes"
            return np.asarray(super().__getitem__(key))

    edges, entry = neighbours.build_graph(unit)
    queries = unit[::20]
    _, away = neighbours.beam_search(unit, edges.view(Counted), entry, queries, neighbours.BEAM)
    exact = np.sort(1 - queries @ unit.T, axis=1)[:, :6]
    assert (away[:, :6] <= exact[:, -1:] + 1e-6).mean() >= 0.9
