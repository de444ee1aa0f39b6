"""Writers of stored tables: Parquet datasets, optionally partitioned.

A dynamic overwrite replaces only the partitions present in the written rows, so a
rerun over the same input, or over input that adds rows, leaves exactly one copy
of every row in each touched partition and never deletes untouched partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "append",
                partition_by: Sequence[str] = (), dynamic: bool = False) -> None:
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.save(path)
