"""Stops followed over time: their landed state at a given moment, and changes of their id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.functions.payload import fetch_class, parse_document
from feedframe.functions.text import normal_name
from feedframe.operators.sequence import hour_bucket, with_running
from feedframe.operators.spatial import pairs_within
from feedframe.operators.stop_stats import ORDER, TRACKED, TRACKED_FIELDS, tracked
from feedframe.schemas import STOP_PAGE, prune
from feedframe.session import materialize


def version_at(history: DataFrame, moments: DataFrame, at: str) -> DataFrame:
    """``moments(naptanId, at, ...)`` with the ``version`` that was valid then, null before the first.

    History and moments are merged into one timeline per stop, and the newest version so far
    is carried along it in buckets of an hour. A busy stop is thus spread over many tasks.
    """
    columns = moments.columns
    line = (moments.withColumns({"_at": F.col(at), "_late": F.lit(1), "_version": F.lit(None).cast("int")})
            .unionByName(history.select("naptanId", F.col("valid_from").alias("_at"), F.lit(0).alias("_late"), F.col("version").alias("_version")),
                         allowMissingColumns=True))
    line = with_running(line, ["naptanId"], ["_at", "_late"], F.col("_version"), hour_bucket("_at"), "version", how="max")
    return line.where("_late = 1").select(*columns, "version")


def fetched_stops(fetch_log: DataFrame) -> DataFrame:
    """``fetch_id, naptanId, fetched_at, attrs`` of the stops in successful responses of stop feeds.

    The first element counts when a page repeats an id.
    """
    page = prune(STOP_PAGE, [f"stopPoints.{f}" for f in ["naptanId", *TRACKED_FIELDS]])
    ok = fetch_class(F.col("status_code"), F.col("body"), F.col("error")) == "json_ok"
    # The class travels as a condition on the document, so that responses are parsed once.
    pages = (fetch_log.where(F.col("topic").startswith("stops-"))
             .select("fetch_id", "fetched_at", F.when(ok, parse_document("body", page)).alias("doc")))
    rows = pages.select("fetch_id", "fetched_at", F.posexplode_outer("doc.stopPoints").alias("position", "stop"))
    first = F.min_by(F.struct("fetched_at", tracked(F.col("stop")).alias("attrs")), "position").alias("first")
    return (rows.where("stop.naptanId is not null").groupBy("fetch_id", F.col("stop.naptanId").alias("naptanId"))
            .agg(first).select("fetch_id", "naptanId", "first.*"))


def state_at_fetch(fetch_log: DataFrame, history: DataFrame) -> DataFrame:
    """``fetch_id, naptanId, fetched_at, version, valid_from, in_step`` of every fetched stop.

    ``history`` has the rows of ``stop_stats.stop_history``. ``in_step`` tells whether the
    landed state equals the fetched one; it is null for stops that had not landed yet.
    """
    fetched = version_at(history, materialize(fetched_stops(fetch_log)), "fetched_at")
    landed = history.select("naptanId", "version", "valid_from", F.struct(*TRACKED).alias("landed"))
    return fetched.join(landed, ["naptanId", "version"], "left").select(
        "fetch_id", "naptanId", "fetched_at", "version", "valid_from",
        F.when(F.col("version").isNotNull(), F.col("attrs").eqNullSafe(F.col("landed"))).alias("in_step"))


def id_changes(occurrences: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """``old_id, new_id, last_seen, first_seen, distance_m``: stops that go on under another id.

    ``occurrences`` has the rows of ``stops.occurrences`` with name and place. An id that ended
    and one that began later match when they have the same name, but for case, spacing and
    Unicode form, and stand at most ``radius_m`` apart. Only pairs in which each is the other's
    nearest match count; ties go to the smallest id.
    """
    seen = F.struct("timestamp", "stop.commonName", "stop.lat", "stop.lon")
    ids = materialize(occurrences.groupBy(F.col("stop.naptanId").alias("id")).agg(
        F.min_by(seen, F.struct(*ORDER)).alias("first"), F.max_by(seen, F.struct(*ORDER)).alias("last")))

    def ends(which: str) -> DataFrame:
        rows = ids.select("id", f"{which}.*").where("commonName is not null and lat is not null and lon is not null")
        return materialize(rows.withColumn("name", normal_name(F.col("commonName"))))

    old, new = ends("last"), ends("first")
    near = pairs_within(old, new, radius_m, alike=["name"]).toDF("old_id", "new_id", "distance_m")
    matches = materialize(near.join(old.select(F.col("id").alias("old_id"), F.col("timestamp").alias("last_seen")), "old_id")
                          .join(new.select(F.col("id").alias("new_id"), F.col("timestamp").alias("first_seen")), "new_id")
                          .where("last_seen < first_seen"))
    of_old = matches.groupBy("old_id").agg(F.min(F.struct("distance_m", "new_id")).alias("best")).select("old_id", "best.new_id")
    of_new = matches.groupBy("new_id").agg(F.min(F.struct("distance_m", "old_id")).alias("best")).select("new_id", "best.old_id")
    return (matches.join(of_old, ["old_id", "new_id"]).join(of_new, ["old_id", "new_id"])
            .select("old_id", "new_id", "last_seen", "first_seen", "distance_m"))
