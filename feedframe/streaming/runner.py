"""Starting streaming queries and the stores they maintain.

Two kinds of sinks are used:

* **Append tables**: Spark's Parquet file sink. Its commit log in the output folder
  makes every micro-batch land exactly once, so a restart from the checkpoint
  neither loses nor repeats rows.
* **Upsert tables**: a ``foreachBatch`` writer that recomputes only the partitions a
  micro-batch touches and replaces them with a dynamic partition overwrite. A
  replayed micro-batch recomputes the same partitions from the same inputs, so it
  leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedframe.sources.tables import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of its files, oldest first.

    The schema comes from the stored files' footers, so no inference pass runs.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(tables_dir.rstrip("/"))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_folder(spark: SparkSession, folder: str, schema,
                  files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files (for example a growing landed log) read as a stream."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def start_append(df: DataFrame, output: str, checkpoint: str,
                 partition_by: Sequence[str] = (), available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once commits."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = _trigger(w, available_now, processing_time)
    return w.start(output)


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  output_mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch."""
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handler))
    w = _trigger(w, available_now, processing_time)
    return w.start()


def _trigger(w, available_now: bool, processing_time: str | None):
    if processing_time:
        return w.trigger(processingTime=processing_time)
    if available_now:
        return w.trigger(availableNow=True)
    return w


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
