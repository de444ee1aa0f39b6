"""Incremental streaming operators: windowed volume, latest stops, profile alerts,
hourly feed health.

The keyed results (latest stop state, alerts, hourly figures) are upsert tables
maintained by ``foreachBatch``: each micro-batch merges its rows into the stored
partitions it touches. State that must survive restarts lives in those tables and
in the stream's checkpoint, both under a shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedframe.functions.time import utc_hour
from feedframe.operators import crowding
from feedframe.operators.crowding_stats import (
    distinct_profiles, profile_digest, profile_entries, stored_profile_changes)
from feedframe.operators.fetches import attempts as fetch_attempts
from feedframe.operators.fetches import health_figures
from feedframe.operators.joins import small_side
from feedframe.operators.messages import latest_keys
from feedframe.operators.upserts import StopDimension, latest_with_order
from feedframe.schemas import MESSAGE_KEY
from feedframe.streaming.runner import run_to_end, start_batches
from feedframe.streaming.upsert import PartitionedStore


VOLUME_STORE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("messages", T.LongType()),
    T.StructField("bytes", T.LongType()), T.StructField("part", T.LongType()),
])
HIGH_STORE = T.StructType([T.StructField("high", T.TimestampType()),
                           T.StructField("batch", T.LongType()), T.StructField("part", T.LongType())])


def windowed_volume(spark: SparkSession, log: DataFrame, output: str, checkpoint: str,
                    window_minutes: int = 10, lateness: str = "10 minutes") -> DataFrame:
    """Messages and bytes per topic and event-time window; messages more than
    ``lateness`` behind the newest event time seen in earlier micro-batches are dropped.

    Replays are dropped by the stream's dedup (state bounded by the same watermark).
    Each micro-batch stores its own partial window counts under its batch id, and the
    newest event time it saw; a replayed batch overwrites its own partials, so nothing
    is counted twice. The result sums the partials per window.
    """
    partials = PartitionedStore(spark, f"{output}/partials", VOLUME_STORE)
    high = PartitionedStore(spark, f"{output}/high", HIGH_STORE)
    deduped = log.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    step_us = window_minutes * 60 * 1_000_000
    delay = F.expr(f"INTERVAL {lateness}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest_before = high.read().where(F.col("batch") < batch_id).agg(F.max("high")).first()[0]
        kept = batch
        if newest_before is not None:
            kept = batch.where(F.col("timestamp") >= F.lit(newest_before) - delay)
        start = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / step_us) * step_us)
        counts = kept.groupBy("topic", start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("bytes"))
        counts = counts.select(
            "topic", "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {window_minutes} MINUTES")).alias("window_end"),
            "messages", "bytes", F.lit(batch_id).cast("long").alias("part"))
        partials.merge(counts, _replace)
        newest = batch.agg(F.max("timestamp").alias("high")).select(
            "high", F.lit(batch_id).cast("long").alias("batch"), F.lit(0).cast("long").alias("part"))

        def add(old: DataFrame, new: DataFrame) -> DataFrame:
            """One row for all earlier batches and one for this, which may be replayed."""
            earlier = old.where(F.col("batch") < batch_id).groupBy("part").agg(
                F.max("high").alias("high"), F.max("batch").alias("batch"))
            return new.unionByName(earlier)

        high.merge(newest.where(F.col("high").isNotNull()), add)

    run_to_end(start_batches(deduped, handle, checkpoint))
    return (partials.read().groupBy("topic", "window_start", "window_end")
            .agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes")))


def latest_stops(spark: SparkSession, log: DataFrame, output: str, checkpoint: str) -> DataFrame:
    dim = StopDimension(spark, output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dim.merge_latest(latest_with_order(batch))

    run_to_end(start_batches(log, handle, checkpoint))
    return dim.current()


DIGEST_STORE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("digest", T.LongType()), T.StructField("part", T.StringType()),
])
PROFILE_STORE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("digest", T.LongType()),
    T.StructField("entries", T.ArrayType(T.StructType([
        T.StructField("day", T.StringType()), T.StructField("timeBand", T.StringType()),
        T.StructField("level", T.FloatType())]))),
    T.StructField("part", T.StringType()),
])
#: Messages with their whole profiles, as the alert job stored them before it stored digests.
WHOLE_PROFILE_STORE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("profile", crowding.PROFILE), T.StructField("part", T.StringType()),
])
ALERT_STORE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("changed_bands", T.LongType()), T.StructField("max_shift", T.DoubleType()),
    T.StructField("part", T.StringType()),
])


def _replace(old: DataFrame, new: DataFrame) -> DataFrame:
    return new


def profile_alerts(spark: SparkSession, log: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Alert rows for profile changes, kept current as messages stream in.

    Each micro-batch appends the digests of its messages' profiles to a history store
    partitioned by topic, and each profile that its topic has not had yet to a second
    one: most messages repeat a profile. For every topic it touches, alerts are
    recomputed from the batch's earliest message onwards, together with the one stored
    message just before it, so a late message corrects the alerts around it while older
    alerts stay as they are. The work per batch follows the batch, not the length of the
    history.
    """
    history = PartitionedStore(spark, f"{output}/digests", DIGEST_STORE)
    profiles = PartitionedStore(spark, f"{output}/distinct_profiles", PROFILE_STORE)
    alerts = PartitionedStore(spark, f"{output}/alerts", ALERT_STORE)

    whole = PartitionedStore(spark, f"{output}/profiles", WHOLE_PROFILE_STORE).read()
    if history.read().isEmpty() and not whole.isEmpty():  # an output folder begun before there were digests
        whole = whole.withColumns({"digest": profile_digest(F.col("profile")),
                                   "entries": profile_entries(F.col("profile"))})
        profiles.append_new(whole.select(*PROFILE_STORE.fieldNames()), ["topic", "digest"])
        history.append_new(whole.select(*DIGEST_STORE.fieldNames()), MESSAGE_KEY)

    def store_profiles(batch: DataFrame, new: DataFrame) -> None:
        """Store the batch's profiles that are not stored yet, each read from one message."""
        known = profiles.touched_by(new).select("topic", "digest")
        keys = (new.join(known, ["topic", "digest"], "left_anti").groupBy("topic", "digest")
                .agg(F.min(F.struct("partition", "offset")).alias("at")).select("topic", "at.*"))
        profiles.append(distinct_profiles(batch, keys).withColumn("part", F.col("topic")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        mp = crowding.message_profiles(batch, profile_digest).withColumn("part", F.col("topic"))
        new = history.append_new(mp.select(*DIGEST_STORE.fieldNames()), MESSAGE_KEY)
        store_profiles(batch, new)
        since = small_side(new.groupBy("topic").agg(F.min("timestamp").alias("since")))
        hist = history.touched_by(new).join(since.withColumnRenamed("topic", "part"), "part")
        recent = hist.where(F.col("timestamp") >= F.col("since"))
        older = hist.where(F.col("timestamp") < F.col("since"))
        before = latest_keys(older.select(*MESSAGE_KEY, "timestamp"))
        window = recent.unionByName(older.join(small_side(before.select(*MESSAGE_KEY)),
                                               MESSAGE_KEY, "left_semi"))
        found = stored_profile_changes(window.select(*MESSAGE_KEY, "timestamp", "digest"),
                                       profiles.touched_by(new).drop("part"), first_changes=False)
        found = found.withColumn("part", F.col("topic")).select(*ALERT_STORE.fieldNames())

        def combine(old: DataFrame, fresh: DataFrame) -> DataFrame:
            kept = (old.join(since, "topic").where(F.col("timestamp") < F.col("since"))
                    .select(*ALERT_STORE.fieldNames()))
            return kept.unionByName(fresh)

        alerts.merge(found, combine)

    run_to_end(start_batches(log, handle, checkpoint))
    return alerts.read().drop("part")


ATTEMPT_STORE = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("feed_id", T.LongType()),
    T.StructField("poll_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("class", T.StringType()), T.StructField("hour", T.TimestampType()),
    T.StructField("part", T.LongType()),
])
HEALTH_STORE = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("hour", T.TimestampType()),
    T.StructField("attempts", T.LongType()), T.StructField("polls", T.LongType()),
    T.StructField("ok_polls", T.LongType()), T.StructField("transport_errors", T.LongType()),
    T.StructField("rate_limited", T.LongType()), T.StructField("server_errors", T.LongType()),
    T.StructField("mean_elapsed_ms", T.DoubleType()),
    T.StructField("max_elapsed_ms", T.IntegerType()),
    T.StructField("part", T.LongType()),
])


def hourly_health(spark: SparkSession, fetches: DataFrame, output: str,
                  checkpoint: str) -> DataFrame:
    """Hourly feed health kept current: attempts are stored once per fetch id in their
    hour's partition, and the figures of every touched hour are recomputed from it.
    A row that arrives hours late lands in its own hour and corrects that hour."""
    store = PartitionedStore(spark, f"{output}/attempts", ATTEMPT_STORE)
    hourly = PartitionedStore(spark, f"{output}/hourly", HEALTH_STORE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        a = fetch_attempts(batch).withColumn("hour", utc_hour("fetched_at"))
        a = a.withColumn("part", F.floor(F.unix_seconds("hour") / 3600).cast("long"))
        new = store.append_new(a.select(*ATTEMPT_STORE.fieldNames()), ["fetch_id"])
        rows = store.touched_by(new)
        figures = rows.groupBy("feed_id", "hour", "part").agg(*health_figures(rows))
        hourly.merge(figures.select(*HEALTH_STORE.fieldNames()), _replace)

    run_to_end(start_batches(fetches, handle, checkpoint))
    return hourly.read().drop("part")
