"""Jobs that write topics or keyed tables: ingest, stop dimension upsert, publishing.

Each job takes ``(spark, tables_dir)`` and writes under the session's shared folder
unless an explicit location is given; it returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators import ingest, stops
from feedframe.operators.publish import latest_messages
from feedframe.operators.upserts import StopDimension
from feedframe.session import run_dir
from feedframe.sinks import write_table
from feedframe.sources import tables
from feedframe.sources.topics import parquet_log, write_parquet_log


def land_fetches(spark: SparkSession, fetch_log: DataFrame, log_path: str,
                 require_ok: bool = False) -> DataFrame:
    """Append every new fetch of ``fetch_log`` to the landed log at ``log_path``.

    Accepted payloads go to their feed's topic, rejects to the quarantine topic, in
    one write partitioned by topic. Fetches already in the log (by fetch id) are
    skipped, so re-running the job appends no message twice. Returns the stored log.
    """
    rows = ingest.landed_rows(fetch_log, require_ok).dropDuplicates(["fetch_id"])
    existing = ingest.read_landed(spark, log_path)
    if existing is not None:
        rows = rows.join(existing.select("fetch_id"), "fetch_id", "left_anti")
    write_table(rows.select(*ingest.LANDED_COLUMNS), log_path, mode="append",
                partition_by=["topic"])
    return spark.read.parquet(log_path)


def feed_ingest(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                require_ok: bool = False) -> DataFrame:
    """Land every polled response as one message; failures become quarantined rows."""
    path = log_path or f"{run_dir(spark, 'feed_ingest')}/log"
    landed = land_fetches(spark, tables.fetch_log(spark, tables_dir), path, require_ok)
    return ingest.ingest_result(landed)


def stop_dimension_upsert(spark: SparkSession, tables_dir: str, store: str | None = None,
                          batches: int = 3) -> DataFrame:
    """Merge the stop topics into a stop dimension batch by batch, out of order and with
    one batch replayed, and return the final table.

    The log is split into ``batches`` disjoint slices by a hash of the message key;
    they are merged in a shuffled order and the first slice is merged again at the
    end. Newer occurrences win, so the final table equals the latest state.
    """
    dim = StopDimension(spark, store or run_dir(spark, "stop_dimension"))
    msgs = tables.stop_messages(spark, tables_dir)
    slot = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(batches))
    order = list(range(batches))[::-1]
    for b in order + order[:1]:
        dim.merge(msgs.where(slot == b))
    return dim.current()


def stop_latest_publish(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                        topic: str = "stops-latest") -> DataFrame:
    """Publish each stop's latest state as a keyed JSON message to ``topic``."""
    path = log_path or f"{run_dir(spark, 'stop_latest_publish')}/log"
    latest = latest_messages(stops.stop_latest(tables.stop_messages(spark, tables_dir)))
    write_parquet_log(latest.select(F.lit(topic).alias("topic"), "key", "value"), path)
    stored = parquet_log(spark, path).where(F.col("topic") == topic)
    return stored.select(F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))
