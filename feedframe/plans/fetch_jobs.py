"""Fetch-log jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds ``fetch_log.parquet``
and ``feeds.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedframe.operators import fetches
from feedframe.sources import tables


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every fetch attempt, from transport failure to valid JSON."""
    return fetches.fetch_outcomes(tables.fetch_log(spark, tables_dir))


def feed_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC hour: polls, attempts, successes, failures and response times."""
    return fetches.feed_health_hourly(tables.fetch_log(spark, tables_dir))


def feed_poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of polls without a usable response, per feed."""
    return fetches.feed_poll_gaps(tables.fetch_log(spark, tables_dir))


def retry_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often polls needed retries and how often a retry rescued them."""
    return fetches.retry_effectiveness(tables.fetch_log(spark, tables_dir))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last usable delivery and staleness of every enabled feed."""
    return fetches.feed_freshness(tables.fetch_log(spark, tables_dir),
                                  tables.feeds(spark, tables_dir))


def rate_limit_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute windows in which a host throttled requests."""
    return fetches.rate_limit_windows(tables.fetch_log(spark, tables_dir))


def feed_config_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed definitions checked against what polling shows."""
    return fetches.feed_config_audit(tables.fetch_log(spark, tables_dir),
                                     tables.feeds(spark, tables_dir))


def fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-feed response-time percentiles."""
    return fetches.fetch_latency_quantiles(tables.fetch_log(spark, tables_dir))


def poll_start_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between each poll's scheduled instant and its first request, per feed."""
    return fetches.poll_start_lag(tables.fetch_log(spark, tables_dir),
                                  tables.feeds(spark, tables_dir))


def poll_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls that never started, were not logged, or delivered, per feed and day."""
    return fetches.poll_accounting(tables.fetch_log(spark, tables_dir), tables.feeds(spark, tables_dir),
                                   tables.read_table(spark, tables_dir, "poll_counts"))


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched response traced to its confirmed sends."""
    return fetches.delivery_audit(tables.fetch_log(spark, tables_dir),
                                  tables.read_table(spark, tables_dir, "send_log"))
