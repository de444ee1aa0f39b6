"""Readers of the landed tables: feed definitions, fetch log and topic log.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
The readers only declare the scan; Catalyst prunes columns and pushes filters
(topic prefix, timestamp type) into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feeds")


def fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetch_log")


def topic_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_log")


def topics_with_prefix(log: DataFrame, prefix: str) -> DataFrame:
    """Messages of topics whose name begins with ``prefix`` (pushed to the scan)."""
    return log.where(F.col("topic").startswith(prefix))


def stop_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics_with_prefix(topic_log(spark, base_dir), "stops-")


def crowding_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics_with_prefix(topic_log(spark, base_dir), "crowding-")
