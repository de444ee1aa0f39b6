"""Topic logs in Kafka or in Parquet, read and written with the same envelope.

Every reader returns the envelope columns ``topic, partition, offset, timestamp,
timestampType, key, value`` — exactly what Spark's Kafka source yields — so all jobs
run unchanged on either store. Kafka needs Spark's Kafka connector on the class path
(``org.apache.spark:spark-sql-kafka-0-10_2.13``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.schemas import ENVELOPE, ENVELOPE_COLUMNS
from feedframe.sinks import write_table
from feedframe.streaming.runner import is_dir


def kafka_log(spark: SparkSession, bootstrap: str, topics: str, streaming: bool = False,
              starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """The retained messages of the topics matching the ``topics`` pattern.

    A batch read covers ``starting`` to ``ending`` offsets (all retained history by
    default); a streaming read starts at ``starting`` and follows new messages.
    """
    reader = spark.readStream if streaming else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("subscribePattern", topics).option("startingOffsets", starting))
    if not streaming:
        r = r.option("endingOffsets", ending)
    return r.load().select(*ENVELOPE_COLUMNS)


def parquet_log(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """A landed Parquet log (a folder, optionally partitioned by topic)."""
    if streaming:
        return spark.readStream.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def write_kafka(messages: DataFrame, bootstrap: str) -> None:
    """Append ``(topic, key, value)`` rows to Kafka, each row to the topic it names."""
    (messages.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).save())


def write_parquet_log(messages: DataFrame, path: str) -> None:
    """Append ``(topic, key, value)`` rows to a Parquet log partitioned by topic.

    Each row becomes a message with the present time and an offset beyond all stored ones.
    """
    spark = messages.sparkSession
    last = parquet_log(spark, path).agg(F.max("offset")).first()[0] if is_dir(spark, path) else None
    offset = F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)
    envelope = messages.select("topic", F.lit(0).alias("partition"), offset.alias("offset"), F.current_timestamp().alias("timestamp"),
                               F.lit(0).alias("timestampType"), F.col("key").cast("binary"), F.col("value").cast("binary"))
    write_table(envelope.select(*ENVELOPE_COLUMNS), path, mode="append", partition_by=["topic"])
