"""Aircraft rows of a saved live-traffic page, extracted with regular
expressions.

Pages are browser-serialised, so tags are balanced.  Every ``<tr>`` with at
least seven ``<td>`` cells is a candidate; cells are id, callsign, country,
(unused), longitude, latitude, altitude.  Nested tables are not supported:
an inner ``<tr>`` ends its outer row early.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrace.functions.text import strip_edges

ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
CELL_PATTERN = r"(?is)<td\b[^>]*>(.*?)</td\s*>"
TAG_PATTERN = r"<[^>]*>"
# A coordinate is the first signed decimal number with a fraction.
COORDINATE_PATTERN = r"-?[0-9]+\.[0-9]+"
# An altitude is the first run of digits.
ALTITUDE_PATTERN = r"[0-9]+"
MIN_CELLS = 7

# Character entities decoded in cell text, in this order (&amp; last).
ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")]


def cell_text(cell: Column) -> Column:
    """A cell's text: tags removed, entities decoded, edges stripped."""
    text = F.regexp_replace(cell, TAG_PATTERN, "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return strip_edges(text)


def page_rows(html: Column) -> Column:
    """All ``<tr>`` rows of a page as ``ARRAY<STRUCT>`` with their 0-based
    index, cell count and the parsed fields (before the keep rules).

    Two passes: the first splits each row into cell texts, the second reads
    fields from them -- lambdas get no common-subexpression elimination, so
    the cell split must not be repeated per field."""
    rows = F.regexp_extract_all(html, F.lit(ROW_PATTERN), 1)
    split = F.transform(
        rows,
        lambda row, index: F.struct(
            index.alias("row_index"),
            F.transform(F.regexp_extract_all(row, F.lit(CELL_PATTERN), 1), cell_text).alias("cells"),
        ),
    )

    def parse(row: Column) -> Column:
        cells = row["cells"]
        return F.struct(
            row["row_index"].alias("row_index"),
            F.size(cells).alias("n_cells"),
            F.get(cells, 0).alias("icao24"),
            F.nullif(F.get(cells, 1), F.lit("")).alias("callsign"),
            F.get(cells, 2).alias("origin_country"),
            F.regexp_substr(F.get(cells, 4), F.lit(COORDINATE_PATTERN)).cast("double").alias("longitude"),
            F.regexp_substr(F.get(cells, 5), F.lit(COORDINATE_PATTERN)).cast("double").alias("latitude"),
            F.coalesce(
                F.regexp_substr(F.get(cells, 6), F.lit(ALTITUDE_PATTERN)).cast("double"), F.lit(0.0)
            ).alias("altitude"),
        )

    return F.transform(split, parse)


def kept_page_rows(html: Column) -> Column:
    """The rows of a page that describe an aircraft: at least seven cells,
    a non-empty id and two non-zero coordinates."""

    def keep(row: Column) -> Column:
        return (
            (row["n_cells"] >= MIN_CELLS)
            & F.coalesce(row["icao24"] != "", F.lit(False))
            & F.coalesce(row["longitude"] != 0.0, F.lit(False))
            & F.coalesce(row["latitude"] != 0.0, F.lit(False))
        )

    return F.filter(page_rows(html), keep)
