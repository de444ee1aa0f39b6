"""Landing polled responses as topic messages.

Each distinct fetch becomes one landed row: accepted bodies go to the feed's topic,
everything else to the quarantine topic with its outcome, all in one write. The
landed rows carry the message envelope (topic, partition, offset, timestamp,
timestampType, key, value) plus the fetch's bookkeeping columns.

The envelope is derived from the fetch itself: ``offset`` is the fetch id and
``partition`` a hash of the feed, so landing the same fetch again yields the same
message key and idempotent writers can skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators.fetches import outcome_column

QUARANTINE_TOPIC = "quarantine"
LANDED_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value",
                  "fetch_id", "feed_id", "source_topic", "poll_id", "status_code", "outcome"]


def landed_rows(fetch_log: DataFrame, require_ok: bool = False, partitions: int = 6) -> DataFrame:
    """Landed message rows for every fetch (not deduplicated).

    Accepted bodies are landed unchanged as UTF-8 bytes; a rejected fetch keeps its
    body (if any) in the quarantine topic for inspection. The create time is the
    fetch time.
    """
    o = outcome_column(require_ok)
    accepted = o == "accepted"
    return fetch_log.select(
        F.when(accepted, F.col("topic")).otherwise(F.lit(QUARANTINE_TOPIC)).alias("topic"),
        F.pmod(F.xxhash64("feed_id"), F.lit(partitions)).cast("int").alias("partition"),
        F.col("fetch_id").alias("offset"),
        F.col("fetched_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"),
        F.col("body").cast("binary").alias("value"),
        "fetch_id", "feed_id", F.col("topic").alias("source_topic"), "poll_id", "status_code",
        o.alias("outcome"))


def landed_polls(polls: DataFrame, require_ok: bool = False) -> DataFrame:
    """Landed message rows for poll responses, which have no fetch id of their own.

    A feed is polled once per poll number, so the two together identify the fetch.
    """
    fetch_id = F.shiftleft(F.col("poll_id").cast("long"), 31) + F.col("feed_id")
    return landed_rows(polls.withColumn("fetch_id", fetch_id), require_ok)


def ingest_result(landed: DataFrame) -> DataFrame:
    """The per-fetch view of a landed log: one row per fetch with its outcome and payload."""
    return landed.select(
        "fetch_id", "feed_id", F.col("source_topic").alias("topic"), "poll_id", "status_code",
        "outcome",
        F.when(F.col("outcome") == "accepted", F.col("value").cast("string")).alias("payload"))


def read_landed(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        missing = ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER")
        if any(m in str(err) for m in missing):
            return None
        raise
