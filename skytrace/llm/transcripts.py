"""Plain transcripts parsed into chat turns.

A hidden Markov model reads a transcript line by line.  Its states are a
speaker's first line and following lines; a line is observed as its speaker
marker (such as ``User:`` or ``[assistant]``), whether a blank line precedes
it, its length and its closing punctuation.  The probabilities are counted
over transcripts with known speakers.  Viterbi's algorithm recovers the most
likely speakers, also where markers are missing or a text quotes one, and the
turns are rendered in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Words that name a speaker, by role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "question", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "agent", "model"),
}
_ROLE_OF = {name: i for i, role in enumerate(ROLES) for name in SPEAKERS[role]}
_MARKER = re.compile(r"\s*(?:[\[<(*#]+\s*)?([A-Za-z]+)(?:\s*[\]>)*]+\s*:?|\s*:)\s*")

MARKS, LENGTHS, ENDINGS = len(ROLES) + 1, 5, 3
OBSERVATIONS = MARKS * 2 * LENGTHS * ENDINGS
STATES = 2 * len(ROLES)  # role * 2 + (0 first line, 1 following line)


def marker(line: str) -> tuple[int, str]:
    """The role a line's marker names (``len(ROLES)``: none), and the rest."""
    found = _MARKER.match(line)
    role = _ROLE_OF.get(found[1].lower()) if found else None
    return (len(ROLES), line) if role is None else (role, line[found.end() :])


def observe(text: str) -> tuple[list[str], np.ndarray]:
    """The non-blank lines of a transcript and an observation for each."""
    lines, seen, blank = [], [], True
    for line in text.splitlines():
        if not line.strip():
            blank = True
            continue
        mark, rest = marker(line)
        length = min(len(rest).bit_length() // 2, LENGTHS - 1)
        ending = 0 if rest.rstrip().endswith("?") else 1 if rest.rstrip().endswith((".", "!")) else 2
        seen.append(((mark * 2 + blank) * LENGTHS + length) * ENDINGS + ending)
        lines.append(line)
        blank = False
    return lines, np.array(seen, np.int64)


@dataclass(frozen=True)
class SpeakerModel:
    """Logarithms of start, transition and emission probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def states(self, seen: np.ndarray) -> np.ndarray:
        """The most likely states of a line of observations (Viterbi)."""
        best = self.start + self.emits[:, seen[0]]
        back = np.zeros((len(seen), STATES), np.int8)
        for i in range(1, len(seen)):
            ways = best[:, None] + self.moves
            back[i] = ways.argmax(axis=0)
            best = ways.max(axis=0) + self.emits[:, seen[i]]
        path = np.empty(len(seen), np.int64)
        path[-1] = best.argmax()
        for i in range(len(seen) - 1, 0, -1):
            path[i - 1] = back[i, path[i]]
        return path


def turns(model: SpeakerModel, text: str | None) -> list[dict]:
    """``role`` and ``text`` of each turn, markers removed."""
    lines, seen = observe(text or "")
    found: list[dict] = []
    if not lines:
        return found
    for line, state in zip(lines, model.states(seen)):
        role, follows = ROLES[state // 2], state % 2
        if follows and found:
            found[-1]["text"] += "\n" + line
        else:
            found.append({"role": role, "text": marker(line)[1]})
    return found


def _known_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (kind, from, to) over transcripts whose turns are known:
    starts, moves between states, and observations of states."""
    for batch in batches:
        counts: dict[tuple[int, int, int], int] = {}
        for text, roles in zip(batch.column("transcript").to_pylist(), batch.column("line_roles").to_pylist()):
            _, seen = observe(text or "")
            before = None
            for observation, (role, first) in zip(seen.tolist(), ((r["role"], r["first"]) for r in roles or [])):
                if role not in ROLES:
                    before = None
                    continue
                state = ROLES.index(role) * 2 + (not first)
                for key in ((0, 0, state) if before is None else (1, before, state), (2, state, observation)):
                    counts[key] = counts.get(key, 0) + 1
                before = state
        columns = list(zip(*((*key, n) for key, n in counts.items()))) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["kind", "a", "b", "n"])


def fit(labelled: DataFrame) -> SpeakerModel:
    """Count the model's probabilities, one added to each.  ``labelled`` has
    ``transcript`` and ``line_roles``: a struct of ``role`` and ``first``
    (whether the line opens a turn) per non-blank line."""
    counted = labelled.select("transcript", "line_roles").mapInArrow(_known_states, "kind bigint, a bigint, b bigint, n bigint")
    tables = [np.ones((1, STATES)), np.ones((STATES, STATES)), np.ones((STATES, OBSERVATIONS)) * 0.1]
    # At most STATES * (STATES + OBSERVATIONS + 1) rows.
    for row in counted.groupBy("kind", "a", "b").agg(F.sum("n").alias("n")).collect():
        tables[row["kind"]][row["a"], row["b"]] += row["n"]
    start, moves, emits = (np.log(t / t.sum(axis=1, keepdims=True)) for t in tables)
    return SpeakerModel(start[0], moves, emits)


def parsed(transcripts: DataFrame, model: SpeakerModel, text: str = "transcript") -> DataFrame:
    """``transcripts`` with ``turns``, an array of ``role`` and ``text``, and
    ``chat``, the canonical rendering.  Null texts and texts without lines
    have no turns and an empty rendering.  Columns of these two names are
    replaced."""

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def parse(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda value: turns(model, value))

    rendered = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n")))
    return transcripts.withColumn("turns", parse(F.col(text))).withColumn("chat", F.array_join(rendered, ""))
