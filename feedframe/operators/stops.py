"""Stop-page operators: parse pages, list and flatten stops, latest stop state.

A stop-page message holds ``stopPoints``, an array of stop documents. The readers
parse each payload once with the declared stop-page schema, pruned to the members
a job reads, and keep the array's order, length and null slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.payload import parse_document
from feedframe.operators.messages import distinct_messages
from feedframe.schemas import MESSAGE_KEY, STOP_PAGE, prune

# Stop members read by the flattened stop rows.
ROW_FIELDS = [
    "naptanId", "indicator", "stopLetter", "icsCode", "stopType", "stationNaptan",
    "status", "commonName", "distance", "placeType", "lat", "lon", "modes", "lines.id",
]

DECIMAL = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def parse_pages(messages: DataFrame, stop_fields: Sequence[str] = (),
                page_fields: Sequence[str] = ()) -> DataFrame:
    """Add ``doc``: the payload parsed as a stop page with only the named members.

    ``stop_fields`` name members of each stop (``"lines.id"`` descends), and
    ``page_fields`` top-level members besides ``stopPoints``. A payload that is null,
    not UTF-8 or not JSON gives a null or all-null ``doc``.
    """
    paths = [f"stopPoints.{f}" for f in stop_fields] + list(page_fields)
    schema = prune(STOP_PAGE, paths or ["stopPoints"])
    return messages.withColumn("doc", parse_document("value", schema))


def stop_listing(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per message with the stops' types, ids and indicators as aligned arrays."""
    d = parse_pages(messages, ["$type", "naptanId", "indicator"])
    sp = F.col("doc.stopPoints")
    out = d.select(
        *MESSAGE_KEY, *keep,
        sp.getField("$type").alias("stop_point_type"),
        sp.getField("naptanId").alias("stop_point_naptanId"),
        sp.getField("indicator").alias("stop_point_indicator"))
    return distinct_messages(out)


def explode_stops(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-null element of ``doc.stopPoints``, with its 0-based ``position``.

    ``posexplode_outer`` plus a position filter keeps a single ``from_json`` in the
    plan (a plain ``explode`` makes Catalyst evaluate the parse again in an
    inferred filter).
    """
    e = parsed.select(*MESSAGE_KEY, *keep,
                      F.posexplode_outer("doc.stopPoints").alias("position", "stop"))
    return e.where(F.col("position").isNotNull() & F.col("stop").isNotNull())


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL), F.trim(text).try_cast("double"))


def stop_rows(messages: DataFrame) -> DataFrame:
    """One typed row per stop occurrence, with its message key and position."""
    parsed = parse_pages(messages, ROW_FIELDS)
    narrow = distinct_messages(parsed.select(*MESSAGE_KEY, "timestamp", "doc"))
    e = explode_stops(narrow, ["timestamp"])
    s = F.col("stop")
    return e.select(
        *MESSAGE_KEY, "timestamp", F.col("position").cast("int"),
        s.naptanId.alias("naptanId"), s.indicator.alias("indicator"),
        s.stopLetter.alias("stopLetter"), s.icsCode.alias("icsCode"),
        s.stopType.alias("stopType"), s.stationNaptan.alias("stationNaptan"),
        s.status.alias("status"), s.commonName.alias("commonName"),
        _decimal(s.distance).alias("distance"), s.placeType.alias("placeType"),
        s.lat.alias("lat"), s.lon.alias("lon"), s.modes.alias("modes"),
        s.lines.getField("id").alias("line_ids"))


def sorted_ids(ids: Column) -> Column:
    """Distinct non-null values of a string array, sorted by code point."""
    return F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))


def occurrences(messages: DataFrame, stop_fields: Sequence[str] = ROW_FIELDS,
                dedup: bool = False) -> DataFrame:
    """Stop occurrences usable for state: timestampType 0 messages, non-null naptanId.

    Columns: message key, ``timestamp``, ``position`` and a ``stop`` struct of the
    requested members. Copies of a message are kept unless ``dedup`` is set; the
    latest-state aggregates do not need it.
    """
    m = messages.where(F.col("timestampType") == 0)
    parsed = parse_pages(m, list(dict.fromkeys(["naptanId", *stop_fields])))
    narrow = parsed.select(*MESSAGE_KEY, "timestamp", "doc")
    if dedup:
        narrow = distinct_messages(narrow)
    e = explode_stops(narrow, ["timestamp"])
    return e.where(F.col("stop.naptanId").isNotNull())


def occurrence_order() -> Column:
    return F.struct("timestamp", "topic", "partition", "offset", "position")


def latest_occurrence(occ: DataFrame) -> DataFrame:
    """The latest occurrence of every naptanId: greatest (timestamp, topic, partition,
    offset, position). Columns: ``naptanId``, ``stop`` (all requested members),
    ``last_seen``, ``topic``, ``partition``, ``offset``, ``position``.

    ``max_by`` aggregates map-side, so a stop repeated in a hot topic costs one row
    per task before the shuffle.
    """
    best = F.max_by(F.struct("stop", "timestamp", "topic", "partition", "offset", "position"),
                    occurrence_order()).alias("_m")
    return (occ.groupBy(F.col("stop.naptanId").alias("naptanId")).agg(best)
            .select("naptanId", "_m.stop", F.col("_m.timestamp").alias("last_seen"),
                    "_m.topic", "_m.partition", "_m.offset", "_m.position"))


def stop_latest(messages: DataFrame) -> DataFrame:
    """Most recent known state of every stop seen in any stop topic."""
    fields = ["commonName", "indicator", "stopLetter", "stopType", "stationNaptan",
              "status", "lat", "lon", "modes", "lines.id"]
    latest = latest_occurrence(occurrences(messages, fields))
    s = F.col("stop")
    return latest.select(
        "naptanId", s.commonName.alias("commonName"), s.indicator.alias("indicator"),
        s.stopLetter.alias("stopLetter"), s.stopType.alias("stopType"),
        s.stationNaptan.alias("stationNaptan"), s.status.alias("status"),
        s.lat.alias("lat"), s.lon.alias("lon"), s.modes.alias("modes"),
        sorted_ids(s.lines.getField("id")).alias("line_ids"), "last_seen", "topic")
