"""Distinct stops over any span of days, from stored daily sketches.

A sketch is a few kilobytes that estimate how many different ids a day had. Sketches of
several days merge into one for the whole span, so the log is read once and never again.
Adding messages a second time changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.functions.time import utc_date
from feedframe.operators import stops

#: Logarithm of a sketch's size; 12 gives errors of about 1.6%.
PRECISION = 12


def daily_sketches(messages: DataFrame) -> DataFrame:
    """``day, sketch`` of the stops in the pages of each UTC day. Rows of several loads may be kept side by side."""
    seen = stops.occurrences(messages, ["naptanId"]).select(utc_date("timestamp").alias("day"), F.col("stop.naptanId").alias("id"))
    return seen.groupBy("day").agg(F.hll_sketch_agg("id", PRECISION).alias("sketch"))


def distinct_stops(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """``first_day, last_day, stops`` for each span, both days included; 0 for spans without pages."""
    days = sketches.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    inside = (F.explode(F.sequence("first_day", "last_day"))).alias("day")
    merged = spans.select("first_day", "last_day", inside).distinct().join(days, "day", "left").groupBy("first_day", "last_day")
    return merged.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("stops"))
