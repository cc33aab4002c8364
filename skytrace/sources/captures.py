"""Captured polls of the feed: API payloads and saved traffic pages.

A poll row carries the HTTP status, the API payload text and, for the web
collector, the saved page.  Everything here is a per-row expression (JSON
parsing into VARIANT, array higher-order functions, regular expressions),
so decoding a poll never needs a shuffle; explosion into one row per state
happens last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.html import kept_page_rows
from skytrace.functions.records import as_vector, decode_vector, json_object, variant_array
from skytrace.functions.text import normalize_callsign
from skytrace.schemas import STATE_FIELD_NAMES, STATE_SLOTS

OK = 200


def typed_field(doc: Column, name: str, dtype: str) -> Column:
    """A top-level field of a VARIANT document, typed as ``from_json``
    types it (a value of the wrong JSON type gives NULL)."""
    raw = F.coalesce(F.to_json(F.try_variant_get(doc, f"$.{name}", "variant")), F.lit("null"))
    return F.from_json(F.concat(F.lit('{"v":'), raw, F.lit("}")), f"v {dtype}")["v"]


def payload_document(polls: DataFrame) -> DataFrame:
    """Add ``_doc``: the payload as a VARIANT when the poll succeeded and
    the payload is a JSON object, else NULL."""
    return polls.withColumn("_doc", F.when(F.col("http_status") == OK, json_object(F.col("payload"))))


def payload_states(doc: Column | None = None) -> Column:
    """The ``states`` array of the payload document (``_doc`` by default)."""
    return variant_array(F.col("_doc") if doc is None else doc, "$.states")


def kept_vectors(states: Column) -> Column:
    """The state vectors worth decoding, as ``ARRAY<STRUCT<state_index,
    vector>>``: non-null arrays of at least 17 slots, with their position in
    ``states`` (dropped elements still count)."""
    indexed = F.transform(states, lambda e, i: F.struct(i.alias("state_index"), as_vector(e).alias("vector")))
    return F.filter(indexed, lambda s: F.coalesce(F.size(s["vector"]) >= STATE_SLOTS, F.lit(False)))


def decoded_vectors(vectors: Column) -> Column:
    """Kept vectors (see :func:`kept_vectors`) decoded once each, as
    ``ARRAY<STRUCT<state_index, r>>`` with ``r`` the 17 typed fields."""
    return F.transform(
        vectors, lambda s: F.struct(s["state_index"].alias("state_index"), decode_vector(s["vector"]).alias("r"))
    )


def drop_empty_polls(polls: DataFrame) -> DataFrame:
    """Polls that succeeded with a JSON object payload whose ``states`` has
    at least one element (null elements count)."""
    docs = payload_document(polls)
    n = F.size(payload_states())
    return docs.where(F.col("_doc").isNotNull() & F.coalesce(n >= 1, F.lit(False))).select(
        "poll_id", "collector", "fetched_at", n.alias("n_states")
    )


def drop_short_states(polls: DataFrame) -> DataFrame:
    """One row per kept state vector of successful polls: its position and
    its length.  A bad vector never removes the others of its poll."""
    docs = payload_document(polls).where(F.col("_doc").isNotNull())
    kept = docs.select("poll_id", F.explode(kept_vectors(payload_states())).alias("s"))
    return kept.select("poll_id", F.col("s.state_index").alias("state_index"), F.size("s.vector").alias("slots"))


def decode_states(polls: DataFrame) -> DataFrame:
    """Typed state records of successful polls, one per kept vector,
    stamped with the capture time (``timestamp``) and the payload's own
    ``snapshot_time``; callsigns are normalized."""
    docs = payload_document(polls).where(F.col("_doc").isNotNull())
    exploded = docs.select(
        "poll_id",
        F.col("fetched_at").alias("timestamp"),
        F.timestamp_seconds(typed_field(F.col("_doc"), "time", "bigint")).alias("snapshot_time"),
        F.explode(kept_vectors(payload_states())).alias("s"),
    )
    decoded = exploded.select(
        "poll_id", F.col("s.state_index").alias("state_index"), "timestamp", "snapshot_time",
        decode_vector(F.col("s.vector")).alias("r"),
    )
    fields = [F.col("r")[name].alias(name) for name in STATE_FIELD_NAMES]
    out = decoded.select("poll_id", "state_index", "timestamp", "snapshot_time", *fields)
    return out.withColumn("callsign", normalize_callsign(F.col("callsign")))


def page_states(polls: DataFrame) -> DataFrame:
    """Aircraft rows extracted from saved pages, with the capture time
    truncated to whole epoch seconds."""
    pages = polls.where(F.col("html").isNotNull())
    rows = pages.select(
        "poll_id",
        F.unix_seconds(F.col("fetched_at")).alias("capture_time"),
        F.explode(kept_page_rows(F.col("html"))).alias("r"),
    )
    return rows.select(
        "poll_id", "r.row_index", "r.icao24", "r.callsign", "r.origin_country",
        "r.longitude", "r.latitude", "r.altitude", "capture_time",
    )


def _count(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def with_state_sources(polls: DataFrame) -> DataFrame:
    """Add ``_page_rows`` (kept page rows), ``_api_vectors`` (kept payload
    vectors), ``source`` (``html`` when the page has rows, else ``api`` when
    the payload has vectors, else NULL) and ``n_states``."""
    docs = payload_document(polls)
    out = docs.withColumn("_page_rows", kept_page_rows(F.col("html"))).withColumn(
        "_api_vectors", kept_vectors(payload_states())
    )
    n_page = _count(F.col("_page_rows"))
    n_api = _count(F.col("_api_vectors"))
    source = F.when(n_page > 0, F.lit("html")).when(n_api > 0, F.lit("api"))
    n = F.when(n_page > 0, n_page).when(n_api > 0, n_api)
    return out.withColumn("source", source).withColumn("n_states", n)


def prefer_scraped_states(polls: DataFrame) -> DataFrame:
    """Per poll, the source of its states: the saved page when it yields any
    row, else the API payload when it keeps any vector; polls with neither
    are dropped."""
    chosen = F.when(F.col("source").isNotNull(), F.array(F.struct("source", "n_states")))
    # A filter would be pushed below the parsing and repeat it.
    return with_state_sources(polls).select("poll_id", "collector", F.inline(chosen))
