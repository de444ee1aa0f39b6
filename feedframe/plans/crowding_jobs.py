"""Crowding jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds ``topic_log.parquet``,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators import clusters, crowding, crowding_series, crowding_stats, similarity
from feedframe.session import run_dir
from feedframe.sinks import write_table
from feedframe.sources import tables


def crowding_day_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crowding message and listed day: band labels and levels as aligned arrays."""
    return crowding.day_curves(tables.crowding_messages(spark, tables_dir))


def crowding_band_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message, day and time band, keeping station and day keys."""
    return crowding.band_rows(tables.crowding_messages(spark, tables_dir))


def crowding_latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crowding topic's current profile, one row per day and band."""
    p = crowding.latest_profile(tables.crowding_messages(spark, tables_dir))
    return p.select("topic", "station", "day", "timeBand", F.col("level").cast("float"))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowding.latest_profile(tables.crowding_messages(spark, tables_dir))


def crowding_document_parse(spark: SparkSession, tables_dir: str,
                            output: str | None = None) -> DataFrame:
    """Parse every crowding message into the typed document and store it as a table."""
    out = output or run_dir(spark, "crowding_document_parse")
    docs = crowding.document_table(tables.crowding_messages(spark, tables_dir))
    write_table(docs, out, mode="overwrite")
    return spark.read.parquet(out).select("topic", "partition", "offset", "timestamp", "doc")


def crowding_peak_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest band of each station and day in the current profiles."""
    return crowding_stats.peak_band(_latest(spark, tables_dir))


def crowding_peak_label_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared am/pm peak bands checked against the busiest bands."""
    msgs = tables.crowding_messages(spark, tables_dir)
    return crowding_stats.peak_label_check(msgs, crowding.latest_profile(msgs))


def crowding_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: mean and max crowding, band count, missing levels."""
    return crowding_stats.daily_summary(_latest(spark, tables_dir))


def crowding_station_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations ranked by how crowded their weekday peaks are."""
    return crowding_stats.station_ranking(_latest(spark, tables_dir))


def crowding_level_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile crowding per day and band across stations."""
    return crowding_stats.level_quantiles(_latest(spark, tables_dir))


def crowding_profile_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each station, the three stations with the most alike current profiles."""
    return similarity.profile_similarity(_latest(spark, tables_dir))


def crowding_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages where a station's published profile actually changes."""
    return crowding_stats.profile_changes(tables.crowding_messages(spark, tables_dir))


def crowding_level_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current levels far from the band's median over the week's snapshots."""
    msgs = tables.crowding_messages(spark, tables_dir)
    return crowding_stats.level_anomalies(crowding.message_profiles(msgs),
                                          crowding.latest_profile(msgs))


def crowding_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped into typical weekly crowding shapes."""
    return clusters.profile_clusters(_latest(spark, tables_dir))


def crowding_day_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crowding message: day names, declared peak bands and time bands as aligned arrays."""
    return crowding.day_arrays(tables.crowding_messages(spark, tables_dir))


def crowding_weekly_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical level per station, day and band, for each season and over all weeks."""
    return crowding_stats.weekly_baseline(tables.read_table(spark, tables_dir, "crowding_archive"))


def crowding_forecast(spark: SparkSession, tables_dir: str, from_week: date | None = None) -> DataFrame:
    """Expected level of each station, day and band for four weeks, learned from the weeks before."""
    return crowding_series.forecast(tables.read_table(spark, tables_dir, "crowding_archive"), from_week)


def crowding_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the level of a station, day and band shifted lastingly."""
    return crowding_series.level_shifts(tables.read_table(spark, tables_dir, "crowding_archive"))
