"""Nearest neighbours against brute force, archives and transcripts by round
trips.  All rows are made up."""

from __future__ import annotations

import numpy as np

from skytrace.llm import neighbours, transcripts, warc
from skytrace.session import run_folder


def test_neighbours_reach_the_recall_of_brute_force(spark):
    points = np.random.default_rng(4).normal(size=(3_000, 16)).round(4)
    points[100:160] = points[50]
    odd = [(None, [1.0] * 16), (9_000, None), (9_001, [0.0] * 16), (9_002, [float("nan")] * 16), (9_003, [None] + [1.0] * 15), (9_004, [])]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())] + odd + [(5, points[5].tolist())], "vec_id bigint, embedding array<double>")
    vectors = neighbours.usable_vectors(table)
    rows = neighbours.nearest(neighbours.build_index(vectors), vectors.where("id % 50 = 0")).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = set()
    for i in range(0, 3_000, 50):
        cosine = (unit @ unit[i]).round(12)
        cosine[i] = -2
        want |= {(i, int(j)) for j in np.lexsort((np.arange(3_000), -cosine))[:5]}
    assert len(rows) == 300 and len(want & {(r.query_id, r.vec_id) for r in rows}) >= 0.95 * len(want)
    assert sorted(r.vec_id for r in rows if r.query_id == 50) == [100, 101, 102, 103, 104]
    none = vectors.where("false")
    assert neighbours.nearest(neighbours.build_index(none), none).count() == 0


def _arc(version: int, captures: list[tuple[str, str, bytes]]) -> bytes:
    middle = " " if version == 1 else " 200 - - 0 a.arc "
    block = f"{version} 0 Test\nURL IP-address ...\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 20010101000000 text/plain{middle}{len(block)}\n".encode() + block
    for url, date, body in captures:
        out += f"\n{url} 192.0.2.1 {date} text/html{middle}{len(body)}\n".encode() + body
    return out


def test_archives_convert_and_read_back(spark):
    page = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + b"line\r\n\r\n\xff\x00" * 20
    first = [("http://a/", "20010101000002", page), ("http://b/", "20010101000001", page), ("http://c/", "20010101000003", b"")]
    files = [("one", _arc(1, first) + b"\ndamaged bytes\n"), ("two", _arc(2, first[:1]))]
    raw = spark.createDataFrame(files, "path string, content binary")
    folder = run_folder(spark, "test-warc")
    warc.write_warc(warc.to_records(raw), folder)
    rows = warc.read_warc(spark, folder).collect()
    assert sorted(r.type for r in rows) == ["resource", "response", "response", "revisit", "revisit"]
    kept = next(r for r in rows if r.target == "http://b/")
    assert kept.type == "response" and bytes(kept.headers + kept.payload) == page and kept.date == "2001-01-01T00:00:01Z"
    assert {r.refers_to for r in rows if r.type == "revisit"} == {kept.record_id}
    assert len({r.record_id for r in rows}) == 5


def test_speakers_are_recovered_without_some_markers(spark):
    def chat(i: int, marked: bool):
        lines, roles = [], []
        for turn in range(6):
            role = ("user", "assistant")[turn % 2]
            body = f"what about {i}?" if role == "user" else f"It is a long answer number {i} to what was asked.\nAnd it has a second line."
            lines.append((f"{role.title()}: " if marked or turn != 2 else "") + body)
            roles += [(role, True)] + [(role, False)] * body.count("\n")
        return "\n\n".join(lines), roles

    schema = "transcript string, line_roles array<struct<role: string, first: boolean>>"
    model = transcripts.fit(spark.createDataFrame([chat(i, i % 2 == 0) for i in range(40)], schema))
    rows = transcripts.parsed(spark.createDataFrame([chat(99, False), (None, None), ("", []), ("\n \n", None)], schema), model).collect()
    assert [t.role for t in rows[0].turns] == ["user", "assistant"] * 3
    assert rows[0].turns[1].text.count("\n") == 1 and rows[0].chat.startswith("<|user|>\nwhat about 99?\n<|end|>\n<|assistant|>\n")
    assert [len(r.turns) for r in rows[1:]] == [0, 0, 0] and rows[1].chat == ""
