"""The pipeline and its stages on small made-up tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

# Names that the stages use for themselves, or that need quoting.
CLASHING = ("row", "id", "text_key", "component", "toxicity", "a.b")
SCHEMA = "doc_id bigint, text string, " + ", ".join(f"`{name}` string" for name in CLASHING)


def _text(subject: int, changed: str = "") -> str:
    words = [f"w{subject}x{i}" for i in range(120)]
    return " ".join([*words[:60], changed or words[60], *words[61:]])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Writes ``documents``, ``labels`` and ``benchmark`` and gives their folder."""

    def write(name: str, documents: list, labels: list, benchmark: list) -> str:
        folder = str(tmp_path_factory.mktemp(name))
        for table, rows, schema in (
            ("documents", documents, SCHEMA),
            ("labels", labels, "doc_id bigint, quality int, toxic int"),
            ("benchmark", benchmark, "item_id bigint, text string"),
        ):
            spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{table}.parquet"))
        return folder

    return write


def test_each_stage_removes_its_own_and_keeps_the_rest(spark, tables):
    question = "the keeper of the old lighthouse counts every ship that passes before the lamp is lit again"
    toxic = [(i, _text(i) + " blarghead snotface") for i in range(100, 130)]
    clean = [(i, _text(i)) for i in range(200, 260)]
    special = [(1, _text(1)), (2, _text(1, "other")), (3, _text(1)), (4, _text(4) + " " + question), (5, None), (6, ""), (None, _text(7)), (None, None), (8, "short")]
    documents = [(i, text, *(f"{name} {i}" for name in CLASHING)) for i, text in toxic + clean + special]
    labels = [(i, 1, int(i < 200)) for i, _ in toxic[5:] + clean[5:]]
    folder = tables("full", documents, labels, [(1, question), (2, None), (3, "")])
    docs = spark.createDataFrame(documents, SCHEMA)
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), SCHEMA)
        left.append({row[0] for row in docs.collect()})
    everyone = {row[0] for row in documents}
    assert everyone - left[0] == set(range(100, 130))
    assert left[0] - left[1] == {2, 3}
    assert left[1] - left[2] == {4}
    assert all(row["a.b"] == f"a.b {row['doc_id']}" and row["toxicity"] == f"toxicity {row['doc_id']}" for row in docs.collect())
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.select("doc_id").collect()} == left[2]


def test_empty_tables_give_no_batches(spark, tables):
    assert corpus_pipeline.run(spark, tables("empty", [], [], [])).count() == 0
