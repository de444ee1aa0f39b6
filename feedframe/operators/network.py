"""The stop network: shared-line components, spatial clusters, nearest stops and
overlap between stop topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.operators import stops
from feedframe.operators.graph import connected_components
from feedframe.operators.similarity import topic_overlap as _overlap
from feedframe.operators.spatial import nearest_neighbours, pairs_within


def line_components(messages: DataFrame) -> DataFrame:
    """Connected parts of the graph of stops and lines (a stop links to each line it
    lists). Stop node ids sort before line node ids, so each part's smallest node is
    its smallest naptanId."""
    latest = stops.latest_occurrence(stops.occurrences(messages, ["lines.id"]))
    s = latest.select("naptanId", stops.sorted_ids(F.col("stop.lines.id")).alias("lines"))
    stop_node = F.concat(F.lit("0"), F.col("naptanId"))
    edges = s.select(stop_node.alias("src"), F.explode("lines").alias("line")).select(
        "src", F.concat(F.lit("1"), F.col("line")).alias("dst"))
    nodes = s.select(stop_node.alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    comp = connected_components(nodes, edges)
    comp = comp.where(F.col("id").startswith("0")).select(
        F.expr("substring(id, 2)").alias("naptanId"),
        F.expr("substring(component, 2)").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    lines = (comp.join(s, "naptanId").select("component", F.explode("lines").alias("l"))
             .groupBy("component").agg(F.count_distinct("l").alias("component_lines")))
    out = comp.join(sizes, "component").join(lines, "component", "left")
    return out.select("naptanId", "component", "component_size",
                      F.coalesce("component_lines", F.lit(0)).cast("long").alias("component_lines"))


def _points(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("naptanId").alias("id"), "lat", "lon", "stationNaptan")


def nearest_stops(latest: DataFrame) -> DataFrame:
    nn = nearest_neighbours(_points(latest))
    return nn.select(F.col("id").alias("naptanId"), "neighbour", "distance_m",
                     F.col("within").alias("within_50m"))


def spatial_clusters(latest: DataFrame, link_m: float = 60.0) -> DataFrame:
    pts = _points(latest)
    edges = pairs_within(pts, pts, link_m).where(F.col("id") < F.col("rid")).select(
        F.col("id").alias("src"), F.col("rid").alias("dst"))
    comp = connected_components(pts.select("id"), edges)
    comp = comp.join(pts.select("id", "stationNaptan"), "id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"),
                                          F.count_distinct("stationNaptan").alias("stations"))
    out = comp.join(sizes, "component")
    return out.select(F.col("id").alias("naptanId"), F.col("component").alias("cluster"),
                      "cluster_size", "stations")


def topic_overlap(messages: DataFrame) -> DataFrame:
    parsed = stops.parse_pages(messages, ["naptanId"])
    occ = stops.explode_stops(parsed.select("topic", "partition", "offset", "doc"))
    ids = occ.select("topic", F.col("stop.naptanId").alias("naptanId")) \
        .where(F.col("naptanId").isNotNull()).distinct()
    return _overlap(ids)
