"""Topic-log jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds ``topic_log.parquet``.
Jobs whose purpose is a stored table (export, compaction, purge, quarantine) write
it under the session's shared folder and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators import messages, topics
from feedframe.operators.schemaless import SchemalessTable
from feedframe.operators.severity import severity_codes as _severity_codes
from feedframe.operators.schema_drift import schema_drift as _schema_drift
from feedframe.session import run_dir
from feedframe.sinks import write_table
from feedframe.sources import tables


def topic_scan(spark: SparkSession, tables_dir: str, topic: str = "stops-a000",
               start_offset: int | None = None, end_offset: int | None = None) -> DataFrame:
    """All retained messages of one topic, optionally within an offset range."""
    return messages.topic_scan(tables.topic_log(spark, tables_dir), topic, start_offset,
                               end_offset)


def topic_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` messages of each topic by partition and offset, with a text prefix."""
    return messages.topic_preview(tables.topic_log(spark, tables_dir), n)


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.partition_stats(tables.topic_log(spark, tables_dir))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.offset_gaps(tables.topic_log(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.late_messages(tables.topic_log(spark, tables_dir))


def topic_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.hourly_volume(tables.topic_log(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.duplicate_report(tables.topic_log(spark, tables_dir))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.latest_snapshot(tables.topic_log(spark, tables_dir))


def changed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.changed_snapshots(tables.topic_log(spark, tables_dir))


def severity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _severity_codes(tables.topic_log(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _schema_drift(tables.topic_log(spark, tables_dir))


def topic_compaction(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Compact keyed topics and store the result, replacing any earlier compaction."""
    out = output or run_dir(spark, "topic_compaction")
    compacted = topics.compaction(tables.topic_log(spark, tables_dir))
    write_table(compacted, out, mode="overwrite")
    return spark.read.parquet(out)


def topic_retention_purge(spark: SparkSession, tables_dir: str, retention_days: int = 3,
                          output: str | None = None) -> DataFrame:
    """Rewrite the log without purged messages; returns the kept messages' keys."""
    out = output or run_dir(spark, "topic_retention_purge")
    kept = topics.retention_kept(tables.topic_log(spark, tables_dir), retention_days)
    write_table(kept, out, mode="overwrite", partition_by=["topic"])
    return spark.read.schema(kept.schema).parquet(out).select("topic", "partition", "offset", "timestamp")


def topic_log_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Export the deduplicated log partitioned by topic and event date.

    The write replaces only the (topic, date) partitions present in the input, so a
    rerun over the same or a larger log leaves one row per message.
    """
    out = output or run_dir(spark, "topic_log_export")
    rows = topics.export_rows(tables.topic_log(spark, tables_dir))
    write_table(rows, out, mode="overwrite", partition_by=["topic", "date"], dynamic=True)
    return spark.read.schema(rows.schema).parquet(out).select(
        "topic", "date", "partition", "offset", "timestamp", "timestampType", "key", "value",
        "payload_text")


def payload_quality(spark: SparkSession, tables_dir: str,
                    quarantine: str | None = None) -> DataFrame:
    """Payload classes per topic; bad payloads go to a quarantine table with their class."""
    base = quarantine or run_dir(spark, "payload_quality")
    classified = topics.classify_payloads(tables.topic_log(spark, tables_dir))
    stored = f"{base}/classified"
    write_table(classified, stored, mode="overwrite")
    classified = spark.read.parquet(stored)
    bad = classified.where(F.col("class").isin(*topics.QUARANTINE_CLASSES))
    write_table(bad, f"{base}/quarantine", mode="overwrite")
    return topics.payload_quality(classified)


def topic_payload_sizes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and day: message count and payload size percentiles."""
    return topics.payload_sizes_daily(tables.topic_log(spark, tables_dir))


def schemaless_feed_table(spark: SparkSession, tables_dir: str, topic: str = "severity",
                          output: str | None = None) -> DataFrame:
    """All records of a feed without an agreed schema, kept as a typed table, as JSON objects."""
    table = SchemalessTable(spark, output or run_dir(spark, "schemaless_feed_table"))
    table.load(tables.topic_log(spark, tables_dir).where(F.col("topic") == topic))
    return table.as_json()
