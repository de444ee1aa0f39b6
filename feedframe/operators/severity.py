"""Severity codes: the latest severity message, which has no agreed schema, as rows.

Each member comes with its JSON kind, so it can be checked before it is typed: strings count
only when they are JSON strings, and the severity level is taken from a JSON integer or a
string of digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.operators.schemaless import array_records


def _string(member: Column) -> Column:
    return F.when(member.kind == "string", member.text)


def _integer(member: Column) -> Column:
    text = F.trim(member.text)
    digits = ((member.kind == "number") & text.rlike("^-?[0-9]+$")) | ((member.kind == "string") & text.rlike("^[0-9]+$"))
    return F.when(digits, text.try_cast("int"))


def severity_codes(log: DataFrame, topic: str = "severity") -> DataFrame:
    """One typed row per JSON-object element of the topic's latest array message."""
    arrays = (log.where((F.col("topic") == topic) & (F.col("timestampType") == 0))
              .select("timestamp", "partition", "offset", array_records("value").alias("records")))
    order = F.when(F.col("records").isNotNull(), F.struct("timestamp", "partition", "offset"))
    elements = (arrays.groupBy().agg(F.max_by("records", order).alias("records"))
                .select(F.posexplode("records").alias("position", "members")).where("members is not null"))

    def member(name: str) -> Column:
        return F.element_at("members", F.lit(name))

    return elements.select(F.col("position").cast("int"), _string(member("modeName")).alias("modeName"),
                           _integer(member("severityLevel")).alias("severityLevel"),
                           _string(member("description")).alias("description"))
