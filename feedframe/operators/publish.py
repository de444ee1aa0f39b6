"""Keyed JSON messages of the latest stop state, for a compacted topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def utc_iso(ts: str) -> F.Column:
    """A timestamp as ISO-8601 text in UTC with microseconds, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(F.col(ts), F.current_timezone()), ISO_MICROS)


def latest_messages(latest: DataFrame) -> DataFrame:
    """``(key, value)`` per stop: the naptanId and a JSON object of its latest state.

    Null attributes are written as JSON null (``ignoreNullFields`` off), so a consumer
    can tell a cleared field from a missing one.
    """
    doc = F.struct(
        "naptanId", "commonName", "indicator", "stopLetter", "stopType", "stationNaptan",
        "status", "lat", "lon", "modes", F.col("line_ids").alias("lineIds"),
        utc_iso("last_seen").alias("lastSeen"))
    return latest.select(F.col("naptanId").alias("key"),
                         F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))
