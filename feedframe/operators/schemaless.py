"""A typed table for a feed without an agreed schema: its columns come from the data.

Every record is first kept as it came, a map from member names to JSON texts and kinds. The
kinds seen for a name are merged in an aggregate, which gives the table's columns. When a
later run meets a new name or a wider type, the table is written anew from the kept records,
so no earlier value is lost; otherwise new rows are appended.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedframe.functions.json_values import read_json, valid_text
from feedframe.operators.messages import distinct_messages
from feedframe.sinks import write_table
from feedframe.streaming.runner import is_dir

KEY = ["partition", "offset", "position"]
#: ``whole`` and ``scale`` count a number's digits before and after the point.
MEMBERS = T.MapType(T.StringType(), T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("whole", T.IntegerType()), T.StructField("scale", T.IntegerType())]))
RECORDS = f"partition int, offset bigint, timestamp timestamp, position int, members {MEMBERS.simpleString()}"
VERSIONS = "version int, path string, columns string"
MAX_DIGITS = 38


class _Number(str):
    """A number's own text."""


def _text(value: object) -> str:
    """Compact JSON text with numbers as they were given."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _member(value: object) -> tuple[str | None, str | None, int, int]:
    if value is None:
        return None, None, 0, 0
    if isinstance(value, _Number):
        exact = Decimal(value)
        scale = max(0, -exact.as_tuple().exponent)
        return "number", str(value), max(1, exact.adjusted() + 1), scale
    if isinstance(value, str):
        return "string", valid_text(value), 0, 0
    return "boolean" if isinstance(value, bool) else "other", valid_text(_text(value)), 0, 0


def records_of(value: bytes | None) -> list[dict | None] | None:
    """The members of each element of a JSON array; None for elements that are no object, and for other texts."""
    try:
        found = read_json(value, number=_Number)
    except ValueError:
        return None
    if not isinstance(found, list):
        return None
    return [{valid_text(k): _member(v) for k, v in r.items()} if isinstance(r, dict) else None for r in found]


@F.pandas_udf(T.ArrayType(MEMBERS))
def array_records(values: pd.Series) -> pd.Series:
    return values.map(records_of)


def message_records(messages: DataFrame) -> DataFrame:
    """One row per record, a JSON object directly inside a message's top-level array."""
    found = distinct_messages(messages.select("topic", "partition", "offset", "timestamp", array_records("value").alias("records")))
    return (found.select("partition", "offset", "timestamp", F.posexplode("records").alias("position", "members"))
            .where("members is not null"))


@dataclass(frozen=True)
class Member:
    """A column of the table: the member's name, its kind and the column's name and type."""

    name: str
    kind: str
    column: str
    type: str


def merged_members(records: DataFrame) -> list[Member]:
    """One column for each member name: numbers or booleans if all its values are, else text."""
    seen = records.select(F.explode("members").alias("name", "m"))
    kinds = seen.groupBy("name").agg(
        F.min("m.kind").alias("least"), F.max("m.kind").alias("most"), F.max("m.whole").alias("whole"), F.max("m.scale").alias("scale"))
    columns, taken = [], {"partition", "offset", "timestamp", "position"}
    for row in kinds.orderBy("name").collect():  # one for each column
        kind = row.least if row.least == row.most and row.least not in (None, "other") else "string"
        kind_type = "string"
        if kind == "boolean":
            kind_type = "boolean"
        elif kind == "number" and row.whole + row.scale <= MAX_DIGITS:
            kind_type = f"decimal({row.whole + row.scale},{row.scale})" if row.scale or row.whole > 18 else "bigint"
        plain = re.fullmatch(r"\w+", row.name, re.ASCII) and row.name.lower() not in taken
        column = row.name if plain else f"member_{len(columns)}"
        taken.add(column.lower())
        columns.append(Member(row.name, kind, column, kind_type))
    return columns


def typed_rows(records: DataFrame, members: list[Member]) -> DataFrame:
    """The records with one typed column per member."""
    return records.select("partition", "offset", "timestamp", "position", *[
        _decimal_text(F.element_at("members", F.lit(m.name)).text, m).cast(m.type).alias(m.column) for m in members])


def _decimal_text(text: Column, member: Member) -> Column:
    """Numbers with an exponent become whole numbers by way of a decimal."""
    return text.cast(f"decimal({MAX_DIGITS},0)") if member.type == "bigint" else text


def record_json(members: list[Member]) -> Column:
    """A typed row as one JSON object with every member."""
    def value(m: Member) -> Column:
        text = F.col(f"`{m.column}`").cast("string")
        if m.kind == "string":
            listed = F.to_json(F.array(text))
            text = F.when(text.isNotNull(), F.substring(listed, 2, F.length(listed) - 2))
        return F.concat(F.lit(json.dumps(m.name) + ":"), F.coalesce(text, F.lit("null")))
    return F.concat(F.lit("{"), F.concat_ws(",", *map(value, members)), F.lit("}"))


class SchemalessTable:
    """The stored records of one feed and the typed table made of them, under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _stored(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(path) if is_dir(self.spark, path) else self.spark.createDataFrame([], schema)

    def _current(self) -> tuple[int, str, list[Member]]:
        """The newest complete version; version 0 is an empty table."""
        row = self._stored("versions", VERSIONS).orderBy(F.desc("version")).first()
        return (row.version, row.path, [Member(**m) for m in json.loads(row.columns)]) if row else (0, "", [])

    def load(self, messages: DataFrame) -> None:
        """Add the messages that aren't stored yet. A run that was cut short is made good by the next."""
        known = self._stored("records", RECORDS)
        write_table(message_records(messages).join(known.select("partition", "offset").distinct(), ["partition", "offset"], "left_anti"), f"{self.path}/records")
        records = self._stored("records", RECORDS)
        members = merged_members(records)
        version, path, before = self._current()
        if version and members == before:
            lacking = records.join(self.spark.read.parquet(path).select(*KEY), KEY, "left_anti")
            write_table(typed_rows(lacking, members), path)
            return
        path = f"{self.path}/table-{version + 1}"
        write_table(typed_rows(records, members), path, mode="overwrite")
        columns = json.dumps([vars(m) for m in members])
        write_table(self.spark.createDataFrame([(version + 1, path, columns)], VERSIONS), f"{self.path}/versions")

    def table(self) -> DataFrame:
        """The typed table."""
        return self.spark.read.parquet(self._current()[1])

    def as_json(self) -> DataFrame:
        """``partition, offset, timestamp, position, record``: each row's members as one JSON object."""
        return self.table().select("partition", "offset", "timestamp", "position", record_json(self._current()[2]).alias("record"))
