"""Topic housekeeping: partition statistics, gaps, lateness, volume, duplication,
compaction, retention, payload quality and change detection.

Each operator narrows the log to the envelope columns and fixed-size payload
summaries (length, digest, class) before any shuffle; payload bytes only travel
where the output carries them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.json_values import json_digest
from feedframe.functions.payload import is_error_body, is_json, payload_class, utf8_text
from feedframe.functions.time import seconds_between, utc_date, utc_hour
from feedframe.operators.joins import small_side
from feedframe.operators.messages import distinct_messages, latest_keys, pick_messages
from feedframe.operators.sequence import block_bucket, hour_bucket, with_previous, with_running
from feedframe.schemas import ENVELOPE_COLUMNS, MESSAGE_KEY
from feedframe.session import materialize

OFFSET_BLOCK = 1 << 20


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def value_digest(value: str | Column = "value") -> Column:
    """SHA-256 of the payload bytes: equal digests mean equal bytes."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sha2(v, 256)


def partition_stats(log: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, replays, offset and time range, bytes, nulls, keys."""
    per_msg = log.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("timestamp").alias("timestamp"),
        F.first("timestampType").alias("timestampType"),
        F.first(F.coalesce(F.length("value"), F.lit(0))).alias("bytes"),
        F.first(F.col("value").isNull()).alias("null_value"),
        F.first(F.col("key").isNotNull()).alias("keyed"))
    ts0 = F.when(F.col("timestampType") == 0, F.col("timestamp"))
    return per_msg.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("copies") - 1).alias("replayed"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min(ts0).alias("first_ts"),
        F.max(ts0).alias("last_ts"),
        F.sum("bytes").cast("long").alias("bytes"),
        _count_if(F.col("null_value")).alias("null_values"),
        _count_if(F.col("keyed")).alias("keyed"))


def offset_gaps(log: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Every gap between consecutive distinct offsets of each topic partition."""
    offs = log.select(*MESSAGE_KEY).distinct()
    prev = with_previous(offs, ["topic", "partition"], ["offset"], ["offset"],
                         block_bucket("offset", block))
    gaps = prev.where(F.col("offset") - F.col("prev.offset") > 1)
    return gaps.select("topic", "partition", F.col("prev.offset").alias("after_offset"),
                       F.col("offset").alias("next_offset"),
                       (F.col("offset") - F.col("prev.offset") - 1).alias("missing"))


def late_messages(log: DataFrame, min_lateness_s: float = 60.0,
                  block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose create time is well before that of an earlier-offset message."""
    m = log.where(F.col("timestampType") == 0).select(*MESSAGE_KEY, "timestamp").distinct()
    r = with_running(m, ["topic", "partition"], ["offset"], F.col("timestamp"),
                     block_bucket("offset", block), "prior_max", how="max", inclusive=False)
    lateness = seconds_between("prior_max", "timestamp")
    r = r.withColumn("lateness_s", lateness)
    return r.where(F.col("lateness_s") > min_lateness_s).select(
        *MESSAGE_KEY, "timestamp", "prior_max", "lateness_s")


def hourly_volume(log: DataFrame) -> DataFrame:
    """Messages, bytes and distinct payloads per topic and event hour."""
    m = log.where(F.col("timestampType") != -1).select(
        *MESSAGE_KEY, utc_hour("timestamp").alias("hour"),
        F.length("value").alias("len"), value_digest().alias("digest"))
    m = distinct_messages(m)
    return m.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("len"), F.lit(0)).cast("long").alias("bytes"),
        F.count_distinct("digest").alias("distinct_payloads"),
        F.max("len").cast("int").alias("max_value_bytes"))


def duplicate_report(log: DataFrame, resend_window_s: float = 1.0) -> DataFrame:
    """Per topic: replayed rows, re-sends under new offsets, repeated payloads."""
    rows = log.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
    m = materialize(distinct_messages(log.select(*MESSAGE_KEY, "timestamp", "timestampType",
                                                 value_digest().alias("digest"))))
    messages = m.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    valued = m.where(F.col("digest").isNotNull())
    repeated = (valued.groupBy("topic", "digest").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("topic")
                .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
                     .alias("repeated_values")))
    ts0 = valued.where(F.col("timestampType") == 0)
    prev = with_previous(ts0, ["topic", "digest"], ["timestamp", "partition", "offset"],
                         ["timestamp"], hour_bucket("timestamp"))
    gap = seconds_between("timestamp", "prev.timestamp")
    resent = prev.groupBy("topic").agg(_count_if(gap <= resend_window_s).alias("resent"))
    out = (rows.join(messages, "topic").join(resent, "topic", "left")
           .join(repeated, "topic", "left"))
    return out.select("topic", "rows", "messages",
                      (F.col("rows") - F.col("messages")).alias("replayed"),
                      F.coalesce("resent", F.lit(0)).cast("long").alias("resent"),
                      F.coalesce("repeated_values", F.lit(0)).cast("long").alias("repeated_values"))


def compaction(log: DataFrame) -> DataFrame:
    """Last value per (topic, partition, key) by offset; a null value deletes the key."""
    keyed = log.where(F.col("key").isNotNull())
    last = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "timestamp", "value"), F.col("offset")).alias("_m"))
    return (last.where(F.col("_m.value").isNotNull())
            .select("topic", "partition", "key", "_m.offset", "_m.timestamp", "_m.value"))


def retention_kept(log: DataFrame, retention_days: int = 3) -> DataFrame:
    """Messages kept by per-topic time retention: recent ones and always the latest."""
    ts0 = log.where(F.col("timestampType") == 0)
    per_topic = latest_keys(ts0).select(
        "topic", F.col("partition").alias("_lp"), F.col("offset").alias("_lo"),
        F.col("timestamp").alias("_lt"))
    horizon = F.col("_lt") - F.make_dt_interval(days=F.lit(retention_days))
    j = ts0.join(small_side(per_topic), "topic")
    keep = (F.col("timestamp") >= horizon) | (
        (F.col("partition") == F.col("_lp")) & (F.col("offset") == F.col("_lo")))
    kept = j.where(keep).select(*ENVELOPE_COLUMNS)
    # Cluster by (topic, partition) so dedup needs no second shuffle and each task
    # writes few topic folders.
    kept = kept.repartition("topic", "partition")
    return kept.dropDuplicates(MESSAGE_KEY)


def latest_snapshot(log: DataFrame) -> DataFrame:
    """Each topic's most recent valid JSON payload, as text, with an error-body flag."""
    text = utf8_text("value")
    cands = log.where(F.col("timestampType") == 0)
    keys = latest_keys(cands, when=is_json(text))
    picked = pick_messages(log, keys)
    payload = utf8_text("value")
    return picked.select(
        *MESSAGE_KEY, "timestamp", payload.alias("payload"),
        (F.regexp_like(payload, F.lit(r"^\s*\{")) & is_error_body(payload)).alias("is_error"))


def changed_snapshots(log: DataFrame) -> DataFrame:
    """Messages whose payload differs in meaning from the previous message of the topic.

    Order per topic is (timestamp, partition, offset). ``run_length`` counts the
    message and the equal messages directly after it. Both the predecessor and the
    run numbers come from hour-bucketed ordered scans, so a hot topic is spread
    over many tasks.
    """
    m = log.where(F.col("timestampType") != -1).select(
        *MESSAGE_KEY, "timestamp", json_digest(F.col("value")).alias("digest"))
    m = materialize(distinct_messages(m))
    order = ["timestamp", "partition", "offset"]
    p = with_previous(m, ["topic"], order, ["digest"], hour_bucket("timestamp"))
    changed = F.col("prev").isNull() | ~F.col("digest").eqNullSafe(F.col("prev.digest"))
    p = materialize(p.withColumn("changed", changed.cast("long")).drop("prev"))
    r = with_running(p, ["topic"], order, F.col("changed"), hour_bucket("timestamp"), "run")
    lengths = r.groupBy("topic", "run").agg(F.count(F.lit(1)).alias("run_length"))
    heads = r.where(F.col("changed") == 1).select(*MESSAGE_KEY, "timestamp", "run")
    return heads.join(lengths, ["topic", "run"]).select(*MESSAGE_KEY, "timestamp", "run_length")


QUARANTINE_CLASSES = ["null", "empty", "not_utf8", "not_json"]


def classify_payloads(log: DataFrame) -> DataFrame:
    """Distinct messages with their payload ``class``; ``value`` kept only for bad ones."""
    c = payload_class("value")
    m = log.select(*MESSAGE_KEY, "timestamp", "timestampType", "key", c.alias("class"),
                   F.when(c.isin(*QUARANTINE_CLASSES), F.col("value")).alias("value"))
    return distinct_messages(m)


def payload_quality(classified: DataFrame) -> DataFrame:
    first = F.min(F.struct("partition", "offset")).alias("_f")
    return (classified.groupBy("topic", "class").agg(F.count(F.lit(1)).alias("messages"), first)
            .select("topic", "class", "messages",
                    F.col("_f.partition").alias("first_offset_partition"),
                    F.col("_f.offset").alias("first_offset")))


def export_rows(log: DataFrame, task_bytes: int = 32 << 20) -> DataFrame:
    """The deduplicated log with an event ``date`` and the payload as text, laid out for
    a write partitioned by topic and date.

    One shuffle serves both the dedup and the file layout: rows are clustered by
    (topic, date, salt), where the salt is a hash of the message key modulo the number
    of ``task_bytes`` in that topic-day's payloads. Copies of a message share all three,
    so dedup runs inside each task. Tasks grow in number with the log, not in size, and
    each writes few (topic, date) folders.
    """
    d = log.select(
        "topic",
        F.when(F.col("timestampType") == 0, utc_date("timestamp")).alias("date"),
        "partition", "offset", "timestamp", "timestampType", "key", "value")
    parts = F.ceil(F.coalesce(F.sum(F.length("value")), F.lit(0)) / task_bytes)
    days = small_side(d.groupBy(F.col("topic").alias("_topic"), F.col("date").alias("_date")).agg(
        F.greatest(parts, F.lit(1)).alias("_spread"), F.sum(F.length("value")).alias("_bytes")))
    tasks = 1 + (days.agg(F.sum("_bytes")).first()[0] or 0) // task_bytes
    d = (d.join(days, F.col("topic").eqNullSafe(F.col("_topic")) & F.col("date").eqNullSafe(F.col("_date")))
         .withColumn("_salt", F.pmod(F.xxhash64("partition", "offset"), F.col("_spread")))
         .drop("_topic", "_date", "_spread", "_bytes"))
    d = d.repartition(tasks, "topic", "date", "_salt")
    d = d.dropDuplicates(["topic", "date", "_salt", "partition", "offset"])
    return d.select("topic", "date", "partition", "offset", "timestamp", "timestampType", "key",
                    "value", utf8_text("value").alias("payload_text"))



# Expected results as DuckDB SQL (tables registered as views under their names) for the
# envelope-level reports; the tests compare the Spark jobs with it.

TOPIC_PARTITION_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log),
r AS (SELECT topic, "partition", count(*) AS n FROM topic_log GROUP BY 1, 2)
SELECT topic, "partition", count(*) AS messages, any_value(r.n) - count(*) AS replayed,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") FILTER (WHERE "timestampType" = 0) AS first_ts,
       max("timestamp") FILTER (WHERE "timestampType" = 0) AS last_ts,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE key IS NOT NULL) AS keyed
FROM d JOIN r USING (topic, "partition") GROUP BY 1, 2
"""

TOPIC_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
l AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM o)
SELECT topic, "partition", "offset" AS after_offset, nxt AS next_offset,
       nxt - "offset" - 1 AS missing
FROM l WHERE nxt - "offset" > 1
"""

TOPIC_HOURLY_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log
           WHERE "timestampType" <> -1)
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes,
       count(DISTINCT value) AS distinct_payloads,
       CAST(max(octet_length(value)) AS INTEGER) AS max_value_bytes
FROM d GROUP BY 1, 2
"""

TOPIC_COMPACTION_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log
           WHERE key IS NOT NULL),
l AS (SELECT DISTINCT ON (topic, "partition", key) * FROM d
      ORDER BY topic, "partition", key, "offset" DESC)
SELECT topic, "partition", key, "offset", "timestamp", value FROM l WHERE value IS NOT NULL
"""

TOPIC_SCAN_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       topic, "partition", "offset", "timestamp", "timestampType", key, value
FROM topic_log WHERE topic = 'stops-a000'
"""


def payload_sizes_daily(log: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per topic and UTC day: messages, and approximate median, 95th percentile and
    exact maximum payload size in bytes, to spot truncated or bloated responses.

    Replayed rows count once; null payloads count as messages without a size.
    """
    m = distinct_messages(log.where(F.col("timestampType") == 0).select(
        *MESSAGE_KEY, utc_date("timestamp").alias("day"), F.length("value").alias("bytes")))
    q = F.percentile_approx("bytes", [0.5, 0.95], accuracy)
    return (m.groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"),
                 F.max("bytes").alias("max_bytes"))
            .select("topic", "day", "messages", F.col("q")[0].alias("p50_bytes"),
                    F.col("q")[1].alias("p95_bytes"), "max_bytes"))
