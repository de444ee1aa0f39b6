"""Envelope-level operators on a topic log: dedup, scans, previews, latest messages.

A topic log row is one message envelope (topic, partition, offset, timestamp,
timestampType, key, value). The same (topic, partition, offset) may appear more
than once when a row is replayed; such rows are identical copies, so any one of
them stands for the message.

Dedup is a shuffle on the message key. Where a job only needs a few fields of the
payload, it narrows the rows first (parse, project) and deduplicates after, so the
shuffle moves the projected fields rather than whole payloads. Aggregations that
are insensitive to copies (max, min, max_by, distinct sets) skip dedup entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedframe.functions.payload import lossy_text
from feedframe.operators.joins import small_side
from feedframe.schemas import ENVELOPE_COLUMNS, MESSAGE_KEY


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); replayed copies collapse to one."""
    return df.dropDuplicates(MESSAGE_KEY)


def topic_scan(log: DataFrame, topic: str, start_offset: int | None = None,
               end_offset: int | None = None) -> DataFrame:
    """All retained messages of one topic, optionally in ``[start_offset, end_offset)``.

    The topic and offset bounds are plain predicates, pushed into the Parquet scan
    (or turned into Kafka offset options by a Kafka reader).
    """
    out = log.where(F.col("topic") == topic)
    if start_offset is not None:
        out = out.where(F.col("offset") >= start_offset)
    if end_offset is not None:
        out = out.where(F.col("offset") < end_offset)
    return distinct_messages(out.select(*ENVELOPE_COLUMNS))


def topic_preview(log: DataFrame, n: int = 20, chars: int = 20) -> DataFrame:
    """The first ``n`` messages of each topic by (partition, offset), with a text prefix.

    Each topic's top ``n`` is found with a bounded per-partition top-k (Spark's
    rank-limit push-down), so no task holds more than ``n`` rows per topic before
    the final rank.
    """
    d = distinct_messages(log.select(
        "topic", "partition", "offset", "timestamp", "timestampType",
        F.substring(lossy_text("value"), 1, chars).alias("preview"),
        F.length("value").cast("int").alias("value_bytes")))
    w = Window.partitionBy("topic").orderBy("partition", "offset")
    return (d.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("topic", F.col("rank").cast("int"), "partition", "offset", "timestamp",
                    "timestampType", "preview", "value_bytes"))


def latest_keys(candidates: DataFrame, group: list[str] | None = None,
                when: Column | None = None) -> DataFrame:
    """The latest message per group (default per topic) among ``candidates``.

    Latest is the greatest timestamp, ties by greatest partition, then offset. The
    result has one row per group with its ``partition``, ``offset`` and ``timestamp``.
    Copies of a message are equal, so no dedup is needed. The aggregate combines
    map-side, so a hot topic costs one row per task.

    ``when`` restricts the candidates with a condition evaluated inside the aggregate.
    Unlike a filter, Catalyst cannot move it below a redistribution of the scan, so
    an expensive test (a parse) runs in the parallel stage, once.
    """
    group = group or ["topic"]
    order = F.struct("timestamp", "partition", "offset")
    if when is not None:
        order = F.when(when, order)
    best = F.max_by(F.struct("partition", "offset", "timestamp"), order).alias("_m")
    return (candidates.groupBy(*group).agg(best).where(F.col("_m").isNotNull())
            .select(*group, "_m.partition", "_m.offset", "_m.timestamp"))


def pick_messages(log: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``log`` whose (topic, partition, offset) is in ``keys``, one per message.

    ``keys`` is a small derived table (one row per topic, say): it is materialised
    and broadcast when its size allows, so the log is filtered in place instead of
    being shuffled.
    """
    k = small_side(keys.select(*MESSAGE_KEY).distinct())
    return distinct_messages(log.join(k, MESSAGE_KEY, "left_semi"))


def decode_payloads(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The payload of each message as text (``json_string``), with the message key and
    any ``keep`` columns; invalid UTF-8 sequences become U+FFFD."""
    return log.select(*MESSAGE_KEY, *keep, lossy_text("value").alias("json_string"))


def encode_messages(rows: DataFrame, topic: str | Column, cols: list[str],
                    key: str | None = None) -> DataFrame:
    """Rows as topic messages: ``(topic, key, value)`` with the named columns as one JSON
    object per row (nulls written as JSON null), ready for a topic writer."""
    t = F.lit(topic) if isinstance(topic, str) else topic
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return rows.select(t.alias("topic"), k.alias("key"), value.alias("value"))
