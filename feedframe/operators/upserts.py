"""Keyed tables kept current by merging batches of new rows.

``StopDimension`` holds the latest state of every stop. A merge takes a batch of
stop-topic messages, reduces it to each stop's latest occurrence, and replaces a
stored row only when the new occurrence is later by (timestamp, topic, partition,
offset, position). Equal or older occurrences change nothing, rows are never
deleted, and merging the same batch twice leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedframe.operators import stops
from feedframe.streaming.upsert import PartitionedStore, hash_part

LATEST_COLUMNS = ["naptanId", "commonName", "indicator", "stopLetter", "stopType",
                  "stationNaptan", "status", "lat", "lon", "modes", "line_ids", "last_seen",
                  "topic"]
ORDER_COLUMNS = ["last_seen", "topic", "partition", "offset", "position"]

S = T.StringType()
STORE_SCHEMA = T.StructType([
    T.StructField("naptanId", S), T.StructField("commonName", S), T.StructField("indicator", S),
    T.StructField("stopLetter", S), T.StructField("stopType", S),
    T.StructField("stationNaptan", S), T.StructField("status", T.BooleanType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("modes", T.ArrayType(S)), T.StructField("line_ids", T.ArrayType(S)),
    T.StructField("last_seen", T.TimestampType()), T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("position", T.IntegerType()), T.StructField("part", T.IntegerType()),
])


def latest_with_order(messages: DataFrame) -> DataFrame:
    """Latest occurrence per stop with the attributes and the full ordering key."""
    fields = ["commonName", "indicator", "stopLetter", "stopType", "stationNaptan",
              "status", "lat", "lon", "modes", "lines.id"]
    latest = stops.latest_occurrence(stops.occurrences(messages, fields))
    s = F.col("stop")
    return latest.select(
        "naptanId", s.commonName.alias("commonName"), s.indicator.alias("indicator"),
        s.stopLetter.alias("stopLetter"), s.stopType.alias("stopType"),
        s.stationNaptan.alias("stationNaptan"), s.status.alias("status"),
        s.lat.alias("lat"), s.lon.alias("lon"), s.modes.alias("modes"),
        stops.sorted_ids(s.lines.getField("id")).alias("line_ids"), "last_seen", "topic",
        "partition", "offset", F.col("position").cast("int"))


def keep_latest(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per naptanId, the row that is latest by the occurrence order."""
    both = old.unionByName(new.select(*old.columns))
    best = F.max_by(F.struct(*both.columns), F.struct(*ORDER_COLUMNS)).alias("_r")
    return both.groupBy("naptanId").agg(best).select("_r.*")


class StopDimension:
    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.store = PartitionedStore(spark, path, STORE_SCHEMA)
        self.buckets = buckets

    def merge_latest(self, latest: DataFrame) -> None:
        """Merge rows shaped like ``latest_with_order`` output."""
        rows = latest.withColumn("part", hash_part("naptanId", self.buckets))
        self.store.merge(rows.select(*STORE_SCHEMA.fieldNames()), keep_latest)

    def merge(self, messages: DataFrame) -> None:
        self.merge_latest(latest_with_order(messages))

    def current(self) -> DataFrame:
        return self.store.read().select(*LATEST_COLUMNS)
