"""Flight phases by least-cost segmentation of tracks.

Every report suggests a phase; each report is given one, where differing from
the suggestion costs 1 and each change of phase costs 2.  The cheapest
assignment follows lasting changes and ignores flickers.

A track is cut into pieces of fifteen minutes, so that a busy shared address is
spread over tasks.  Pieces are solved exactly all the same:

1. per piece, the cost of getting from each phase before it to each at its end;
2. per aircraft, over its pieces backwards: what each phase at a piece's end
   costs in the rest of the flight;
3. per piece, the best assignment for each phase before it, as runs;
4. per aircraft, over its pieces forwards: the runs that follow each other.

The steps per aircraft see one small row per piece or run, not the reports.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators.tracks import distinct_reports
from skytrace.session import run_folder

PHASES = ("ground", "climb", "cruise", "descent")
LEVEL_RATE = 1.5
FLIGHT_GAP_SECONDS = 1_800
# Shorter than the gap between flights, so a piece belongs to one flight.
PIECE_SECONDS = 900
CHANGE = 2
# Costs of each phase per suggestion; the last row is for reports without one.
MISSES = np.vstack([1 - np.eye(4, dtype=np.int32), np.zeros((1, 4), np.int32)])
NO_SUGGESTION = 4
# Before a flight's first report there is no phase, and no cost of a change.
NO_PHASE = 4
CHANGES = np.vstack([CHANGE * (1 - np.eye(4, dtype=np.int32)), np.zeros((1, 4), np.int32)])
# Suggestions of several pieces handled as one array, which bounds memory.
CELLS = 1_000_000


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of similar length: their rows in the batch, their lengths
    (falling) and the places of their reports in the flattened list, padded by
    repeating the last."""
    reports = batch.column("reports")
    starts, lengths = reports.offsets.to_numpy()[:-1] - reports.offsets[0].as_py(), reports.value_lengths().to_numpy()
    order, at = np.argsort(-lengths, kind="stable"), 0
    while at < len(order):
        longest = lengths[order[at]]
        rows = order[at : at + max(1, CELLS // longest)]
        at += len(rows)
        yield rows, lengths[rows], starts[rows, None] + np.minimum(np.arange(longest), lengths[rows, None] - 1)


def _piece_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = batch.column("reports")
        suggestion = reports.flatten().field("suggestion").to_numpy()
        costs = np.zeros((len(batch), 5, 4), np.int32)
        for rows, lengths, places in _blocks(batch):
            total = CHANGES + MISSES[suggestion[places[:, 0]], None]
            for i in range(1, places.shape[1]):
                live = np.searchsorted(-lengths, -i)  # pieces with more than i reports come first
                step = total[:live]
                total[:live] = np.minimum(step, step.min(axis=2, keepdims=True) + CHANGE) + MISSES[suggestion[places[:live, i]], None]
            costs[rows] = total
        flat = pa.ListArray.from_arrays(np.arange(0, 20 * len(batch) + 1, 20, dtype=np.int32), pa.array(costs.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("icao24"), batch.column("piece"), flat], names=["icao24", "piece", "costs"])


def _costs_ahead(pieces: pa.Table) -> pa.Table:
    """One aircraft's pieces: the cost of each phase at their end in the rest of
    the flight, and whether a flight starts with them."""
    pieces = pieces.sort_by("piece")
    first, last = pieces.column("first").to_numpy(), pieces.column("last").to_numpy()
    starts = np.append(True, first[1:] - last[:-1] > FLIGHT_GAP_SECONDS * 1_000_000)
    costs = pieces.column("costs").combine_chunks().flatten().to_numpy().reshape(-1, 5, 4)
    ahead = np.zeros((len(first), 4), np.int32)
    for i in range(len(first) - 1, 0, -1):
        if not starts[i]:
            total = (costs[i, :4] + ahead[i]).min(axis=1)
            ahead[i - 1] = total - total.min()
    lists = pa.ListArray.from_arrays(np.arange(0, 4 * len(first) + 1, 4, dtype=np.int32), pa.array(ahead.ravel()))
    return pa.table({"icao24": pieces.column("icao24"), "piece": pieces.column("piece"), "starts": pa.array(starts), "ahead": lists})


def _piece_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["icao24", "piece", "starts", "before", "run", "phase", "first_report_id", "phase_start", "phase_end", "reports"]
    for batch in batches:
        reports = batch.column("reports").flatten()
        suggestion, time, report_id = (reports.field(name).to_numpy() for name in ("suggestion", "time", "report_id"))
        ahead = batch.column("ahead").flatten().to_numpy().reshape(-1, 4)
        starts = batch.column("starts").to_numpy(zero_copy_only=False)
        for rows, lengths, places in _blocks(batch):
            count, longest = places.shape
            after, onward = ahead[rows], np.zeros((longest, count, 4), np.int32)
            for i in range(longest - 1, -1, -1):
                live = np.searchsorted(-lengths, -i)
                onward[i, :live] = step = after[:live] + MISSES[suggestion[places[:live, i]]]
                after[:live] = np.minimum(step, step.min(axis=1, keepdims=True) + CHANGE)
            # Of equally cheap phases the first counts, report by report.
            before = np.tile(np.arange(5), (count, 1))
            phases = np.full((count, 5, longest), -1, np.int8)
            for i in range(longest):
                live = np.searchsorted(-lengths, -i)
                before[:live] = (onward[i, :live, None] + CHANGES[before[:live]]).argmin(axis=2)
                phases[:live, :, i] = before[:live]
            # A flight's first piece has no phase before it, the others have one.
            phases[starts[rows], :NO_PHASE] = -1
            phases[~starts[rows], NO_PHASE] = -1
            changed = phases != np.concatenate([np.full((count, 5, 1), -1, np.int8), phases[:, :, :-1]], axis=2)
            piece, entry, begin = np.nonzero(changed & (phases >= 0))
            same = np.append((piece[1:] == piece[:-1]) & (entry[1:] == entry[:-1]), False)
            end = np.where(same, np.append(begin[1:], 0), lengths[piece]) - 1
            source = pa.array(rows[piece])
            columns = [
                *(batch.column(name).take(source) for name in ("icao24", "piece", "starts")),
                entry.astype(np.int32), begin.astype(np.int32), phases[piece, entry, begin].astype(np.int32),
                report_id[places[piece, begin]], time[places[piece, begin]], time[places[piece, end]], end - begin + 1,
            ]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def _joined_runs(runs: pa.Table) -> pa.Table:
    """One aircraft's runs per piece and phase before it: those that follow each
    other, joined where the phase goes on."""
    rows = runs.sort_by([("piece", "ascending"), ("before", "ascending"), ("run", "ascending")])
    piece, starts, before, phase = (rows.column(c).to_numpy() for c in ("piece", "starts", "before", "phase"))
    begin = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (before[1:] != before[:-1])))
    end = np.append(begin[1:], len(piece))
    chosen, phase_before = [], NO_PHASE
    for low, high in zip(begin, end):
        if low == 0 or piece[low] != piece[low - 1]:
            phase_before = NO_PHASE if starts[low] else int(phase[chosen[-1]])
        if before[low] == phase_before:
            chosen.extend(range(low, high))
            phase_before = -1  # this piece is settled
    kept, phase = rows.take(pa.array(chosen)), phase[chosen]
    flight = np.cumsum((kept.column("before").to_numpy() == NO_PHASE) & (kept.column("run").to_numpy() == 0))
    new = np.append(True, (phase[1:] != phase[:-1]) | (flight[1:] != flight[:-1]))
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(new)) - 1
    return pa.table(
        {
            "first_report_id": kept.column("first_report_id").take(pa.array(first)),
            "icao24": kept.column("icao24").take(pa.array(first)),
            "phase": pa.array([PHASES[p] for p in phase[first]], pa.string()),
            "phase_start": kept.column("phase_start").take(pa.array(first)),
            "phase_end": kept.column("phase_end").take(pa.array(last)),
            "reports": pa.array(np.add.reduceat(kept.column("reports").to_numpy(), first)),
        }
    )


# Workers get these functions by value and need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flight_phases(df: DataFrame) -> DataFrame:
    """Per unbroken run of one phase within a flight: ``first_report_id``,
    ``icao24`` (lower case), ``phase``, ``phase_start``, ``phase_end`` and
    ``reports``.  Repeated reports count once; a flight ends with a silence of
    more than half an hour.  A report suggests ground if the aircraft is on it,
    else climb, descent or cruise by its vertical rate, if known."""
    rate = F.when(~F.isnan("vertical_rate"), F.col("vertical_rate"))
    suggestion = (
        F.when(F.col("on_ground"), 0).when(rate.isNull(), NO_SUGGESTION).when(rate > LEVEL_RATE, 1).when(rate < -LEVEL_RATE, 3).otherwise(2)
    )
    known = distinct_reports(df.where(F.col("icao24").isNotNull()).withColumn("icao24", F.lower("icao24")))
    report = F.struct(F.unix_micros("poll_time").alias("time"), "report_id", suggestion.alias("suggestion"))
    piece = F.floor(F.unix_seconds("poll_time") / PIECE_SECONDS).alias("piece")
    grouped = known.groupBy("icao24", piece).agg(F.sort_array(F.collect_list(report)).alias("reports"))
    path = run_folder(df.sparkSession, "track-pieces")
    grouped.write.parquet(path)
    pieces = df.sparkSession.read.schema(grouped.schema).parquet(path)

    spans = pieces.select("icao24", "piece", F.get("reports.time", F.lit(0)).alias("first"), F.element_at("reports.time", -1).alias("last"))
    costs = pieces.mapInArrow(_piece_costs, "icao24 string, piece bigint, costs array<int>").join(spans, ["icao24", "piece"])
    ahead = costs.groupBy("icao24").applyInArrow(_costs_ahead, "icao24 string, piece bigint, starts boolean, ahead array<int>")
    runs = pieces.join(ahead, ["icao24", "piece"]).mapInArrow(
        _piece_runs,
        "icao24 string, piece bigint, starts boolean, before int, run int, phase int, "
        "first_report_id bigint, phase_start bigint, phase_end bigint, reports bigint",
    )
    joined = runs.groupBy("icao24").applyInArrow(
        _joined_runs, "first_report_id bigint, icao24 string, phase string, phase_start bigint, phase_end bigint, reports bigint"
    )
    return joined.withColumn("phase_start", F.timestamp_micros("phase_start")).withColumn("phase_end", F.timestamp_micros("phase_end"))
