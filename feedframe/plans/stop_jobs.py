"""Stop-page jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``topic_log.parquet``
(and ``feeds.parquet`` where named), and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators import change_feed, line_changes, network, stop_identity, stop_sketches, stop_stats, stops
from feedframe.session import run_dir
from feedframe.sinks import write_table
from feedframe.sources import tables


def stop_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stop-page message: stop types, ids and indicators as aligned arrays."""
    return stops.stop_listing(tables.stop_messages(spark, tables_dir))


def stop_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per stop occurrence."""
    return stops.stop_rows(tables.stop_messages(spark, tables_dir))


def stop_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known state of every stop."""
    return stops.stop_latest(tables.stop_messages(spark, tables_dir))


def line_stop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each line, the stops and stations that currently list it."""
    return stop_stats.line_stop_counts(tables.stop_messages(spark, tables_dir))


def line_shared_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of lines serving at least one common stop."""
    return stop_stats.line_shared_stops(tables.stop_messages(spark, tables_dir))


def line_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected parts of the stop network, stops linked by a shared line."""
    return network.line_components(tables.stop_messages(spark, tables_dir))


def station_stop_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops grouped under their station."""
    return stop_stats.station_stop_groups(stop_latest(spark, tables_dir))


def stop_nearest_neighbour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest other stop of every stop with coordinates."""
    return network.nearest_stops(stop_latest(spark, tables_dir))


def stop_spatial_clusters(spark: SparkSession, tables_dir: str, link_m: float = 60.0) -> DataFrame:
    """Interchange clusters: stops linked transitively within ``link_m`` metres."""
    return network.spatial_clusters(stop_latest(spark, tables_dir), link_m)


def stop_distance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported stop distances against the great-circle distance from the feed's centre."""
    return stop_stats.distance_check(tables.stop_messages(spark, tables_dir),
                                     tables.feeds(spark, tables_dir))


def stop_page_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared totals, repeated ids and distance order of every stop page."""
    return stop_stats.page_consistency(tables.stop_messages(spark, tables_dir))


def stop_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops whose name varies across snapshots, cosmetic or real."""
    return stop_stats.stop_name_variants(tables.stop_messages(spark, tables_dir))


def stop_mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stops per transport mode and stop type."""
    return stop_stats.stop_mode_counts(stop_latest(spark, tables_dir))


def stop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines serving each stop, by the stop's latest state."""
    return stop_stats.stop_lines(tables.stop_messages(spark, tables_dir))


def stop_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-value properties of each stop, by its latest state."""
    return stop_stats.stop_properties(tables.stop_messages(spark, tables_dir))


def stop_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child stop ids declared by each stop, by its latest state."""
    return stop_stats.stop_children(tables.stop_messages(spark, tables_dir))


def stop_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting of every stop, and whether it dropped out of a page."""
    return stop_stats.stop_presence(tables.stop_messages(spark, tables_dir))


def stop_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stop's open/closed status flipped, and its current status."""
    return stop_stats.stop_status_changes(tables.stop_messages(spark, tables_dir))


def stop_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Versioned stop history, stored as a table later runs can extend."""
    out = output or run_dir(spark, "stop_history")
    hist = stop_stats.stop_history(tables.stop_messages(spark, tables_dir))
    write_table(hist, out, mode="overwrite")
    return spark.read.parquet(out)


def stops_near_point(spark: SparkSession, tables_dir: str, lat: float = 48.61,
                     lon: float = 11.87, radius_m: float = 500.0) -> DataFrame:
    """Current stops within a radius of a point, nearest first."""
    return stop_stats.stops_near_point(stop_latest(spark, tables_dir), lat, lon, radius_m)


def stop_topic_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the stop sets of different stop topics."""
    return network.topic_overlap(tables.stop_messages(spark, tables_dir))


def distinct_stops_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stops per day and overall."""
    return stop_stats.distinct_stops_daily(tables.stop_messages(spark, tables_dir))


def stop_line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences where the set of lines serving a stop changed, with lines added and removed."""
    return stop_stats.stop_line_changes(tables.stop_messages(spark, tables_dir))


def stop_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops inserted, updated and deleted by each page of a stop topic."""
    return change_feed.stop_changes(tables.stop_messages(spark, tables_dir))


def line_fewest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest changes between every two lines that the current network joins."""
    return line_changes.fewest_changes(line_shared_stops(spark, tables_dir))


def stop_state_at_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched stop against the state that the landed history gave for it at that moment."""
    return stop_identity.state_at_fetch(tables.fetch_log(spark, tables_dir), stop_history(spark, tables_dir))


def distinct_stops_trailing(spark: SparkSession, tables_dir: str, days: int = 3, output: str | None = None) -> DataFrame:
    """For each day with stop pages, about how many stops the ``days`` days up to it had.

    The daily sketches are stored under ``output``; later runs can add to them.
    """
    out = output or run_dir(spark, "stop_sketches")
    write_table(stop_sketches.daily_sketches(tables.stop_messages(spark, tables_dir)), out)
    stored = spark.read.parquet(out)
    spans = stored.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day")).distinct()
    return stop_sketches.distinct_stops(stored, spans)
