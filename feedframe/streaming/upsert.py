"""Upsert stores for streaming jobs: keep a keyed table current, partition by partition.

A store is a Parquet table partitioned by a ``part`` column derived from the key (a
hash bucket, an hour, a topic). For each micro-batch the caller supplies the new
rows; the store reads the current rows of only the partitions those rows touch
(partition pruning) and merges old and new with a caller-supplied function. Merging is
a pure function of old rows and new rows, so re-running a batch after a failure
gives the same table.

A merge writes the touched partitions to a new version folder and changes no older
one. Readers take each partition from the newest complete version that has it, so a job
that dies while it writes leaves the table as it was. What a merge replaced is deleted
at the next merge if the same run wrote it; older leftovers stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.sinks import write_table


class PartitionedStore:
    """Use one store either with ``merge`` or with ``append_new`` and ``append``."""

    def __init__(self, spark: SparkSession, path: str, schema, part: str = "part"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = part
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _data(self) -> str:
        return f"{self.path}/data"

    def _find(self, pattern: str) -> list[str]:
        """Files and folders under the store that match, as full paths."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
        return [f.getPath().toString() for f in found or []]

    def _newest(self) -> dict[str, str]:
        """For each partition's folder name, its folder in the newest complete version."""
        complete = {f.rsplit("/", 1)[0] for f in self._find("versions/version=*/_SUCCESS")}
        folders = [f.rsplit("/", 1) for f in self._find(f"versions/version=*/{self.part}=*")]
        folders = [(version, name) for version, name in folders if version in complete]
        return {name: f"{version}/{name}" for version, name in sorted(folders, key=lambda f: _number(f[0]))}

    def read(self) -> DataFrame:
        folders = list(self._newest().values())
        base = f"{self.path}/versions"
        if not folders and self._find("data"):
            folders, base = [self._data()], self._data()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", base).parquet(*folders)
        return rows.select(*self.schema.fieldNames())

    def touched_by(self, rows: DataFrame) -> DataFrame:
        """The stored rows of the partitions that ``rows`` have; no others are read."""
        values = [r[0] for r in rows.select(self.part).distinct().collect()]
        same = F.col(self.part).isin([v for v in values if v is not None])
        return self.read().where(same | F.col(self.part).isNull() if None in values else same)

    def merge(self, new_rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge ``new_rows`` (already carrying ``part``) into the store."""
        self._remove_replaced()
        new_rows = self._staged(new_rows)
        merged = combine(self.touched_by(new_rows), new_rows)
        before = self._newest()
        number = max(map(_number, self._find("versions/version=*")), default=0) + 1
        write_table(merged, f"{self.path}/versions/version={number}", mode="overwrite", partition_by=[self.part])
        written = self._find(f"versions/version={number}/{self.part}=*")
        names = {f.rsplit("/", 1)[1] for f in written}
        self._replaced += [f for name, f in before.items() if name in names and f in self._made]
        self._made.update(written)

    def _staged(self, rows: DataFrame) -> DataFrame:
        """A copy of a batch's rows, kept until the next batch."""
        folder = f"{self.path}/staging/{uuid.uuid4().hex}"
        write_table(rows, folder)
        self._replaced.append(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _remove_replaced(self) -> None:
        """Delete what this run staged or replaced in the batch before."""
        jvm = self.spark.sparkContext._jvm
        for folder in self._replaced:
            p = jvm.org.apache.hadoop.fs.Path(folder)
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
            self._made.discard(folder)
        self._replaced = []

    def append_new(self, rows: DataFrame, key: list[str]) -> DataFrame:
        """Append the rows whose ``key`` is not stored yet; returns the rows of the batch.

        Only the key columns of the touched partitions are read to find what is new,
        and stored partitions are never rewritten, so the cost of a batch follows the
        batch, not the size of the store. A replayed batch finds its rows stored and
        appends nothing.
        """
        self._remove_replaced()
        batch = self._staged(rows.dropDuplicates(key))
        fresh = batch.join(self.touched_by(batch).select(*key), key, "left_anti")
        self.append(fresh)
        return batch

    def append(self, rows: DataFrame) -> None:
        """Append rows that the caller knows to be new."""
        write_table(rows.select(*self.schema.fieldNames()), self._data(), mode="append",
                    partition_by=[self.part])


def _number(version: str) -> int:
    return int(version.rsplit("=", 1)[1])


def hash_part(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
