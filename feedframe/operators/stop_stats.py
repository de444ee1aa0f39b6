"""Analytics over stop occurrences and the latest state of every stop.

Most reports start from ``stops.latest_occurrence``: one row per naptanId holding the
members of its latest occurrence. Per-stop arrays (lines, properties, children) are
cleaned inside the row with higher-order functions; only the final grouping
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedframe.functions.geo import haversine_m
from feedframe.functions.payload import parse_document
from feedframe.functions.time import utc_date
from feedframe.functions.text import normal_name
from feedframe.operators import stops
from feedframe.operators.messages import distinct_messages, latest_keys, pick_messages
from feedframe.operators.sequence import hour_bucket, with_next, with_previous, with_running
from feedframe.schemas import MESSAGE_KEY
from feedframe.session import materialize


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _latest(messages: DataFrame, fields: list[str]) -> DataFrame:
    return stops.latest_occurrence(stops.occurrences(messages, fields))


def line_stop_counts(messages: DataFrame) -> DataFrame:
    latest = _latest(messages, ["lines.id", "stationNaptan", "modes"])
    rows = latest.select("naptanId", F.col("stop.stationNaptan").alias("station"),
                         F.col("stop.modes").alias("modes"),
                         F.explode(stops.sorted_ids(F.col("stop.lines.id"))).alias("line_id"))
    rows = rows.select("line_id", "naptanId", "station", F.explode_outer("modes").alias("mode"))
    return rows.groupBy("line_id").agg(
        F.count_distinct("naptanId").alias("stops"),
        F.count_distinct("station").alias("stations"),
        F.array_sort(F.collect_set("mode")).alias("modes"))


def line_pairs(ids: Column) -> Column:
    """All unordered pairs (a < b) of a sorted distinct id array, as structs."""
    return F.flatten(F.transform(ids, lambda a, i: F.transform(
        F.slice(ids, i + 2, F.greatest(F.size(ids), F.lit(1))),
        lambda b: F.struct(a.alias("line_a"), b.alias("line_b")))))


def line_shared_stops(messages: DataFrame) -> DataFrame:
    """Pairs of lines serving a common stop. Pairs come from each stop's own line
    list, so the work per stop is bounded by one document's array."""
    latest = _latest(messages, ["lines.id"])
    ids = stops.sorted_ids(F.col("stop.lines.id"))
    pairs = latest.select("naptanId", F.explode(line_pairs(ids)).alias("p"))
    return pairs.groupBy("p.line_a", "p.line_b").agg(F.count(F.lit(1)).alias("shared_stops"))


def stop_mode_counts(latest: DataFrame) -> DataFrame:
    """Current stops per transport mode and stop type (``latest`` = stop_latest rows)."""
    modes = F.array_distinct(F.filter("modes", lambda m: m.isNotNull()))
    modes = F.when(F.size(modes) > 0, modes).otherwise(F.array(F.lit(None).cast("string")))
    rows = latest.select("naptanId", "stopType", "status", F.explode(modes).alias("mode"))
    return rows.groupBy("mode", "stopType").agg(
        F.count(F.lit(1)).alias("stops"), _count_if(F.col("status")).alias("open_stops"))


def station_stop_groups(latest: DataFrame) -> DataFrame:
    """Stops grouped under their station; the lists are a station's own stops."""
    s = latest.where(F.col("stationNaptan").isNotNull())
    modes = s.select("stationNaptan", F.explode("modes").alias("m")).groupBy("stationNaptan") \
        .agg(F.array_sort(F.collect_set("m")).alias("modes"))
    lines = s.select("stationNaptan", F.explode("line_ids").alias("l")).groupBy("stationNaptan") \
        .agg(F.array_sort(F.collect_set("l")).alias("line_ids"))
    base = s.groupBy("stationNaptan").agg(
        F.count(F.lit(1)).alias("stops"), _count_if(F.col("status")).alias("open_stops"),
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.array_sort(F.collect_list("naptanId")).alias("stop_ids"))
    j = base.join(modes, "stationNaptan", "left").join(lines, "stationNaptan", "left")
    empty = F.array().cast("array<string>")
    return j.select("stationNaptan", "stops", "open_stops",
                    F.coalesce("modes", empty).alias("modes"),
                    F.coalesce("line_ids", empty).alias("line_ids"), "lat", "lon", "stop_ids")


def _first_by(arr: Column, same) -> Column:
    """Elements of ``arr`` with no earlier element that ``same`` matches."""
    numbered = F.transform(arr, lambda e, i: F.struct(e.alias("e"), i.alias("i")))
    return F.transform(F.filter(numbered, lambda x: ~F.exists(
        numbered, lambda y: (y.i < x.i) & same(y.e, x.e))), lambda x: F.struct(x.e.alias("e"),
                                                                              x.i.alias("i")))


def stop_lines(messages: DataFrame) -> DataFrame:
    latest = _latest(messages, ["lines.id", "lines.name", "lines.routeType", "lines.status"])
    lines = F.filter("stop.lines", lambda l: l.isNotNull() & l.id.isNotNull())
    firsts = _first_by(lines, lambda a, b: a.id == b.id)
    rows = latest.select("naptanId", F.explode(firsts).alias("x"))
    return rows.select("naptanId", F.col("x.e.id").alias("line_id"),
                       F.col("x.e.name").alias("line_name"),
                       F.col("x.e.routeType").alias("route_type"),
                       F.col("x.e.status").alias("line_status"))


def stop_properties(messages: DataFrame) -> DataFrame:
    latest = _latest(messages, ["additionalProperties"])
    props = F.filter("stop.additionalProperties", lambda p: p.isNotNull() & p.key.isNotNull())
    firsts = _first_by(props, lambda a, b: a.category.eqNullSafe(b.category) & (a.key == b.key))
    rows = latest.select("naptanId", F.explode(firsts).alias("x"))
    return rows.select("naptanId", F.col("x.e.category").alias("category"),
                       F.col("x.e.key").alias("key"), F.col("x.e.value").alias("value"),
                       F.col("x.e.sourceSystemKey").alias("source_system_key"))


CHILDREN = T.StructType([T.StructField("stopPoints", T.ArrayType(T.StructType([
    T.StructField("naptanId", T.StringType()),
    T.StructField("children", T.ArrayType(T.VariantType()))])))])


def stop_children(messages: DataFrame) -> DataFrame:
    """Child stop ids declared by each stop's latest state, and whether they are known.

    Children are read as VARIANT so a JSON string (the id itself) is told apart from
    an object (whose ``naptanId`` member is the id).
    """
    m = messages.where(F.col("timestampType") == 0)
    parsed = m.withColumn("doc", parse_document("value", CHILDREN))
    occ = stops.explode_stops(parsed.select(*MESSAGE_KEY, "timestamp", "doc"), ["timestamp"])
    occ = occ.where(F.col("stop.naptanId").isNotNull())
    latest = stops.latest_occurrence(occ)
    kids = latest.select("naptanId", F.explode("stop.children").alias("c"))
    kind = F.call_function("schema_of_variant", F.col("c"))
    child = (F.when(kind == "STRING", F.call_function("variant_get", F.col("c"), F.lit("$"),
                                                       F.lit("string")))
             .when(kind.startswith("OBJECT"),
                   F.call_function("try_variant_get", F.col("c"), F.lit("$.naptanId"),
                                   F.lit("string"))))
    kids = kids.select("naptanId", child.alias("child_id")).where(F.col("child_id").isNotNull()) \
        .distinct()
    known = stops.parse_pages(messages, ["naptanId"])
    known = stops.explode_stops(known.select(*MESSAGE_KEY, "doc")).select(
        F.col("stop.naptanId").alias("child_id")).where(F.col("child_id").isNotNull()).distinct()
    known = known.withColumn("child_known", F.lit(True))
    j = kids.join(known, "child_id", "left")
    return j.select("naptanId", "child_id",
                    F.coalesce("child_known", F.lit(False)).alias("child_known"))


def stop_presence(messages: DataFrame) -> DataFrame:
    occ = stops.occurrences(messages, ["naptanId"], dedup=True)
    per_stop = occ.groupBy(F.col("stop.naptanId").alias("naptanId")).agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count_distinct("topic").alias("topics"),
        F.count_distinct("topic", "partition", "offset").alias("messages"))
    seen = occ.select(F.col("stop.naptanId").alias("naptanId"), "topic").distinct()
    m = messages.where(F.col("timestampType") == 0)
    cands = stops.parse_pages(m, ["naptanId"])
    keys = latest_keys(cands, when=F.col("doc.stopPoints").isNotNull())
    latest = stops.parse_pages(pick_messages(m, keys), ["naptanId"])
    in_latest = stops.explode_stops(latest.select(*MESSAGE_KEY, "doc")).select(
        F.col("stop.naptanId").alias("naptanId"), "topic").distinct()
    dropped = seen.join(in_latest, ["naptanId", "topic"], "left_anti").select("naptanId") \
        .distinct().withColumn("dropped", F.lit(True))
    j = per_stop.join(dropped, "naptanId", "left")
    return j.select("naptanId", "first_seen", "last_seen", "topics", "messages",
                    F.coalesce("dropped", F.lit(False)).alias("dropped"))


ORDER = ["timestamp", "topic", "partition", "offset", "position"]


def _ordered_occurrences(messages: DataFrame, fields: list[str]) -> DataFrame:
    occ = stops.occurrences(messages, fields, dedup=True)
    return occ.select(F.col("stop.naptanId").alias("naptanId"), *ORDER, "stop")


def stop_status_changes(messages: DataFrame) -> DataFrame:
    occ = _ordered_occurrences(messages, ["status"])
    occ = occ.select("naptanId", *ORDER, F.col("stop.status").alias("status")) \
        .where(F.col("status").isNotNull())
    p = with_previous(materialize(occ), ["naptanId"], ORDER, ["status"], hour_bucket("timestamp"))
    flip = F.col("prev").isNotNull() & (F.col("status") != F.col("prev.status"))
    order = F.struct(*ORDER)
    return p.groupBy("naptanId").agg(
        _count_if(flip).alias("changes"),
        F.max_by("status", order).alias("last_status"),
        F.max(F.when(flip, F.col("timestamp"))).alias("last_change"),
        F.avg((~F.col("status")).cast("double")).alias("closed_share"))


TRACKED = ["commonName", "indicator", "stopType", "stationNaptan", "status", "line_ids"]
TRACKED_FIELDS = [*TRACKED[:-1], "lines.id"]


def tracked(stop: Column) -> Column:
    """The attributes of a parsed stop whose changes the history keeps."""
    return F.struct(*[stop[a].alias(a) for a in TRACKED[:-1]],
                    stops.sorted_ids(stop["lines"].getField("id")).alias("line_ids"))


def stop_history(messages: DataFrame) -> DataFrame:
    """Versions of each stop: maximal runs of occurrences with equal tracked attributes."""
    occ = _ordered_occurrences(messages, TRACKED_FIELDS)
    occ = occ.select("naptanId", *ORDER, tracked(F.col("stop")).alias("attrs"))
    bucket = hour_bucket("timestamp")
    p = with_previous(materialize(occ), ["naptanId"], ORDER, ["attrs"], bucket)
    new = F.col("prev").isNull() | ~F.col("attrs").eqNullSafe(F.col("prev.attrs"))
    p = materialize(p.withColumn("new", new.cast("long")).drop("prev"))
    r = with_running(p, ["naptanId"], ORDER, F.col("new"), hour_bucket("timestamp"), "version")
    versions = r.groupBy("naptanId", "version").agg(
        F.min("timestamp").alias("valid_from"), F.count(F.lit(1)).alias("occurrences"),
        F.min_by("attrs", F.struct(*ORDER)).alias("attrs"))
    nxt = with_next(versions, ["naptanId"], ["version"], ["valid_from"],
                    hour_bucket("valid_from"))
    return nxt.select("naptanId", F.col("version").cast("int"), "valid_from",
                      F.col("next.valid_from").alias("valid_to"),
                      *[F.col(f"attrs.{a}").alias(a) for a in TRACKED], "occurrences")


def stop_name_variants(messages: DataFrame) -> DataFrame:
    """Stops whose published name varies; cosmetic variants normalise to one form.

    Names are made distinct per stop before the Python normaliser runs, so it sees
    each (stop, name) once however often the page repeats.
    """
    parsed = stops.parse_pages(messages, ["naptanId", "commonName"])
    occ = stops.explode_stops(parsed.select(*MESSAGE_KEY, "doc"))
    names = occ.select(F.col("stop.naptanId").alias("naptanId"),
                       F.col("stop.commonName").alias("name")) \
        .where(F.col("naptanId").isNotNull() & F.col("name").isNotNull()).distinct()
    names = names.withColumn("normal", normal_name(F.col("name")))
    g = names.groupBy("naptanId").agg(
        F.count(F.lit(1)).alias("raw_names"), F.count_distinct("normal").alias("normal_names"),
        F.array_sort(F.collect_list("name")).alias("names"))
    g = g.where(F.col("raw_names") >= 2)
    return g.select("naptanId", "raw_names", "normal_names",
                    (F.col("normal_names") == 1).alias("cosmetic_only"), "names")


def page_consistency(messages: DataFrame) -> DataFrame:
    parsed = stops.parse_pages(messages, ["naptanId", "distance"], ["total"])
    d = parsed.select(*MESSAGE_KEY, "doc")
    sp = F.col("doc.stopPoints")
    ids = F.filter(sp.getField("naptanId"), lambda x: x.isNotNull())
    repeated = F.size(F.filter(F.array_distinct(ids),
                               lambda i: F.size(F.filter(ids, lambda x: x == i)) > 1))
    dists = F.filter(F.transform(sp, lambda s: stops._decimal(s.distance)),
                     lambda x: x.isNotNull())
    n = F.size(dists)
    sorted_ = F.when(n < 2, F.lit(True)).otherwise(F.forall(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        lambda i: F.element_at(dists, i - 1) <= F.element_at(dists, i)))
    total_txt = F.trim(F.col("doc.total"))
    total = F.when(total_txt.rlike(r"^\d+$"), total_txt.try_cast("long"))
    out = d.select(
        *MESSAGE_KEY, F.size(sp).cast("int").alias("stops"), total.alias("total"),
        repeated.cast("int").alias("repeated_ids"), sorted_.alias("sorted"),
        F.size(F.filter(sp, lambda s: s.naptanId.isNull())).cast("int").alias("missing_ids"))
    out = out.withColumn("total_ok", F.coalesce(F.col("total") == F.col("stops"), F.lit(False)))
    # Pages without a stop array are dropped after the dedup, so the parse stays in
    # the parallel stage.
    return distinct_messages(out).where(F.col("stops") >= 0).select(
        *MESSAGE_KEY, "stops", "total", "total_ok", "repeated_ids", "sorted", "missing_ids")


def distance_check(messages: DataFrame, feeds: DataFrame, tolerance_m: float = 25.0) -> DataFrame:
    m = messages.where(F.col("timestampType") == 0)
    cands = stops.parse_pages(m, ["naptanId"])
    keys = latest_keys(cands, when=F.col("doc.stopPoints").isNotNull())
    latest = stops.parse_pages(pick_messages(m, keys), ["naptanId", "distance", "lat", "lon"])
    sp = F.filter("doc.stopPoints", lambda s: s.isNotNull() & s.naptanId.isNotNull()
                  & s.lat.isNotNull() & s.lon.isNotNull())
    firsts = _first_by(sp, lambda a, b: a.naptanId == b.naptanId)
    rows = latest.select("topic", F.explode(firsts).alias("x")).select("topic", "x.e.*")
    f = feeds.where(F.col("enabled") & (F.col("kind") == "stops") & F.col("lat").isNotNull()
                    & F.col("lon").isNotNull())
    f = f.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), F.first("lat").alias("flat"),
                               F.first("lon").alias("flon")).where(F.col("n") == 1)
    j = rows.join(f, "topic")
    reported = stops._decimal(F.col("distance"))
    computed = haversine_m(F.col("flat"), F.col("flon"), F.col("lat"), F.col("lon"))
    j = j.select("topic", "naptanId", reported.alias("reported_m"), computed.alias("computed_m"))
    off = F.abs(F.col("reported_m") - F.col("computed_m")) > tolerance_m
    bad = F.col("reported_m").isNull() | off
    return j.withColumn("bad", bad)


def stops_near_point(latest: DataFrame, lat: float, lon: float, radius_m: float) -> DataFrame:
    """Current stops within ``radius_m`` of a point, nearest first.

    A latitude band prunes rows before the exact haversine test. The rank is a
    running count over (distance, naptanId) computed in distance rings, so even a
    radius that takes in every stop is ranked by many tasks, not one.
    """
    dlat = radius_m / 111_000.0 + 0.01
    s = latest.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                     & F.col("lat").between(lat - dlat, lat + dlat))
    s = s.withColumn("distance_m", haversine_m(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon")))
    s = s.where(F.col("distance_m") <= radius_m).withColumn("_all", F.lit(0))
    ring = F.floor(F.col("distance_m") / max(radius_m / 10_000.0, 1.0))
    ranked = with_running(s, ["_all"], ["distance_m", "naptanId"], F.lit(1), ring, "rank")
    return ranked.select("naptanId", F.col("rank").cast("int"), "distance_m", "commonName",
                         "stopType", "status", "line_ids")


def distinct_stops_daily(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stops per UTC day and overall (HyperLogLog++), with exact
    counts of contributing messages. One ``rollup`` pass gives the per-day rows and the
    overall row (day null) together."""
    occ = stops.occurrences(messages, ["naptanId"])
    occ = occ.select(utc_date("timestamp").alias("day"), *MESSAGE_KEY,
                     F.col("stop.naptanId").alias("naptanId"))
    return occ.rollup("day").agg(
        F.approx_count_distinct("naptanId", rsd).alias("approx_stops"),
        F.count_distinct("topic", "partition", "offset").alias("messages"))


def stop_line_changes(messages: DataFrame) -> DataFrame:
    """When the lines serving a stop change: one row per occurrence whose sorted
    distinct line ids differ from the stop's previous occurrence, with the ids added
    and removed. Occurrences are ordered per stop as in the stop history, in hour
    buckets, so a stop repeated in a hot topic is spread over tasks."""
    occ = _ordered_occurrences(messages, ["lines.id"])
    occ = materialize(occ.select("naptanId", *ORDER,
                                 stops.sorted_ids(F.col("stop.lines.id")).alias("line_ids")))
    p = with_previous(occ, ["naptanId"], ORDER, ["line_ids"], hour_bucket("timestamp"))
    p = p.where(F.col("prev").isNotNull() & (F.col("line_ids") != F.col("prev.line_ids")))
    return p.select(
        "naptanId", "timestamp", "topic", "partition", "offset",
        F.array_except("line_ids", "prev.line_ids").alias("added"),
        F.array_except("prev.line_ids", "line_ids").alias("removed"))
