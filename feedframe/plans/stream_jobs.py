"""Streaming jobs: the landed tables read as streams, results kept in stored tables.

Each job takes ``(spark, tables_dir)``, starts its query with an ``availableNow``
trigger (process everything there is, then stop), and returns the stored result.
Output and checkpoint folders can be given; by default a fresh pair under the
session's shared folder is used. Starting the same job again with the same folders
resumes from the checkpoint and adds nothing twice. A continuously running service
starts the same DataFrames with ``runner.start_append(..., processing_time=...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedframe.operators import crowding, ingest, stops
from feedframe.operators.messages import distinct_messages
from feedframe.schemas import ENVELOPE_COLUMNS
from feedframe.session import run_dir
from feedframe.streaming import incremental
from feedframe.streaming.runner import run_to_end, start_append, stream_table


def _dirs(spark: SparkSession, name: str, output: str | None, checkpoint: str | None):
    base = run_dir(spark, name)
    return output or f"{base}/out", checkpoint or f"{base}/checkpoint"


def feed_ingest_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                       checkpoint: str | None = None,
                       files_per_trigger: int | None = None,
                       dedup_horizon: str | None = None) -> DataFrame:
    """Continuous ingest: each new fetch lands once, in its topic or in quarantine.

    Repeated fetch ids are dropped across micro-batches, however late they come, so the
    state keeps every fetch id. With ``dedup_horizon``, such as "7 days", it keeps them
    for that long behind the newest fetch time only, and later rows are lost.
    """
    out, ck = _dirs(spark, "feed_ingest_stream", output, checkpoint)
    fetches = stream_table(spark, tables_dir, "fetch_log", files_per_trigger)
    if dedup_horizon:
        fetches = fetches.withWatermark("fetched_at", dedup_horizon)
        rows = ingest.landed_rows(fetches).dropDuplicatesWithinWatermark(["fetch_id"])
    else:
        rows = ingest.landed_rows(fetches).dropDuplicates(["fetch_id"])
    run_to_end(start_append(rows.select(*ingest.LANDED_COLUMNS), out, ck, ["topic"]))
    return ingest.ingest_result(spark.read.parquet(out))


def land_polls(polls: DataFrame, output: str, checkpoint: str,
               processing_time: str | None = None) -> StreamingQuery:
    """Start landing a stream of poll responses in the feeds' topics under ``output``.

    ``polls`` comes from ``sources.poll.poll_stream``, which polls every feed on its
    period, or from ``sources.http.fetch`` over a stream of requests. Rejected responses
    go to the quarantine topic. Polling and landing are one query: a batch that fails is
    polled again as a whole, and only one of its results is committed.
    """
    rows = ingest.landed_polls(polls).select(*ingest.LANDED_COLUMNS)
    return start_append(rows, output, checkpoint, ["topic"], processing_time=processing_time)


def stop_listing_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                        checkpoint: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """The stop listing, appended as stop-page messages arrive."""
    out, ck = _dirs(spark, "stop_listing_stream", output, checkpoint)
    log = stream_table(spark, tables_dir, "topic_log", files_per_trigger).where(
        F.col("topic").startswith("stops-"))
    run_to_end(start_append(stops.stop_listing(log), out, ck))
    return spark.read.parquet(out)


def crowding_day_curves_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                               checkpoint: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Per-day crowding curves, appended as crowding messages arrive."""
    out, ck = _dirs(spark, "crowding_day_curves_stream", output, checkpoint)
    log = stream_table(spark, tables_dir, "topic_log", files_per_trigger).where(
        F.col("topic").startswith("crowding-"))
    run_to_end(start_append(crowding.day_curves(log), out, ck))
    return spark.read.parquet(out)


def topic_dedup_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                       checkpoint: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """The landed log with replayed rows dropped, one row per message."""
    out, ck = _dirs(spark, "topic_dedup_stream", output, checkpoint)
    log = stream_table(spark, tables_dir, "topic_log", files_per_trigger)
    run_to_end(start_append(distinct_messages(log.select(*ENVELOPE_COLUMNS)), out, ck))
    return spark.read.parquet(out).select(*ENVELOPE_COLUMNS)


def topic_volume_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                        checkpoint: str | None = None, window_minutes: int = 10,
                        lateness: str = "10 minutes",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Messages and bytes per topic in ten-minute event-time windows, dropping messages
    that arrive more than ``lateness`` behind the newest event time already seen."""
    out, ck = _dirs(spark, "topic_volume_stream", output, checkpoint)
    log = stream_table(spark, tables_dir, "topic_log", files_per_trigger).where(
        F.col("timestampType") == 0)
    return incremental.windowed_volume(spark, log, out, ck, window_minutes, lateness)


def stop_latest_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                       checkpoint: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """The latest state of every stop, upserted as stop pages stream in."""
    out, ck = _dirs(spark, "stop_latest_stream", output, checkpoint)
    log = stream_table(spark, tables_dir, "topic_log", files_per_trigger).where(
        F.col("topic").startswith("stops-"))
    return incremental.latest_stops(spark, log, out, ck)


def crowding_change_alerts_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                                  checkpoint: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for every change of a station's streamed crowding profile."""
    out, ck = _dirs(spark, "crowding_change_alerts_stream", output, checkpoint)
    log = stream_table(spark, tables_dir, "topic_log", files_per_trigger).where(
        F.col("topic").startswith("crowding-"))
    return incremental.profile_alerts(spark, log, out, ck)


def feed_health_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                       checkpoint: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Hourly per-feed health, updated as fetch rows stream in (late rows included)."""
    out, ck = _dirs(spark, "feed_health_stream", output, checkpoint)
    fetches = stream_table(spark, tables_dir, "fetch_log", files_per_trigger)
    return incremental.hourly_health(spark, fetches, out, ck)
