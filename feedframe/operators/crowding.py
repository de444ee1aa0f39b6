"""Crowding operators: parse profiles, per-day curves, band rows, current profiles.

A crowding message is the weekly profile of one station: ``daysOfWeek`` is an array
of days, each with an array of quarter-hour ``timeBands`` and a crowding level
``percentageOfBaseLine`` (a 32-bit float).

A *profile* is the cleaned form used for comparisons: day names trimmed and
upper-cased, only MON to SUN, the first element winning when a day repeats, bands
with a null label skipped and the first winning when a label repeats within a day.
It is computed inside each message with higher-order array functions, so cleaning
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedframe.functions.payload import parse_document
from feedframe.operators.messages import distinct_messages, latest_keys, pick_messages
from feedframe.schemas import CROWDING, MESSAGE_KEY, prune

DAYS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]
WEEKDAYS = DAYS[:5]

# Type of a cleaned profile: one entry per kept (day, band).
PROFILE = T.ArrayType(T.StructType([
    T.StructField("day", T.StringType()), T.StructField("day_index", T.IntegerType()),
    T.StructField("am", T.StringType()), T.StructField("pm", T.StringType()),
    T.StructField("timeBand", T.StringType()), T.StructField("band_index", T.IntegerType()),
    T.StructField("level", T.FloatType())]))
PROFILE_TYPE = PROFILE.simpleString()


def parse_profiles(messages: DataFrame, paths: Sequence[str] | None = None) -> DataFrame:
    """Add ``doc``: the payload parsed with the crowding schema (optionally pruned)."""
    schema = prune(CROWDING, list(paths)) if paths else CROWDING
    return messages.withColumn("doc", parse_document("value", schema))


def document_table(messages: DataFrame) -> DataFrame:
    """One row per message with its typed crowding document."""
    d = parse_profiles(messages)
    return distinct_messages(d.select(*MESSAGE_KEY, "timestamp", "doc"))


def day_curves(messages: DataFrame) -> DataFrame:
    """One row per message and listed day with aligned band labels and levels."""
    d = parse_profiles(messages, ["daysOfWeek.dayOfWeek", "daysOfWeek.timeBands"])
    narrow = distinct_messages(d.select(*MESSAGE_KEY, F.col("doc.daysOfWeek").alias("days")))
    e = narrow.select(*MESSAGE_KEY, F.posexplode_outer("days").alias("day_index", "day"))
    e = e.where(F.col("day_index").isNotNull())
    bands = F.col("day.timeBands")
    return e.select(
        *MESSAGE_KEY, F.col("day_index").cast("int"),
        F.col("day.dayOfWeek").alias("dayOfWeek"),
        bands.getField("timeBand").alias("timeBand"),
        bands.getField("percentageOfBaseLine").alias("percentageOfBaseLine"))


def band_rows(messages: DataFrame) -> DataFrame:
    """One row per message, non-null day and non-null band, with station and day keys."""
    d = parse_profiles(messages)
    narrow = distinct_messages(d.select(*MESSAGE_KEY, "timestamp", "doc"))
    days = narrow.select(*MESSAGE_KEY, "timestamp", F.col("doc.naptan").alias("station"),
                         F.posexplode_outer("doc.daysOfWeek").alias("day_index", "day"))
    days = days.where(F.col("day").isNotNull())
    bands = days.select(*MESSAGE_KEY, "timestamp", "station", "day_index",
                        F.col("day.dayOfWeek").alias("dayOfWeek"),
                        F.posexplode_outer("day.timeBands").alias("band_index", "band"))
    bands = bands.where(F.col("band").isNotNull())
    return bands.select(
        *MESSAGE_KEY, "timestamp", "station", F.col("day_index").cast("int"),
        F.col("band_index").cast("int"), "dayOfWeek",
        F.col("band.timeBand").alias("timeBand"),
        F.col("band.percentageOfBaseLine").alias("level"))


def _norm_day(text: Column) -> Column:
    return F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _days(doc: Column) -> Column:
    """Each day element with its cleaned name and position: struct(day, day_index, am,
    pm, bands), the name computed once per day."""
    return F.transform(doc.getField("daysOfWeek"), lambda d, i: F.struct(
        _norm_day(d.getField("dayOfWeek")).alias("day"), i.alias("day_index"),
        d.getField("amPeakTimeBand").alias("am"), d.getField("pmPeakTimeBand").alias("pm"),
        d.getField("timeBands").alias("bands")))


def _kept_days(doc: Column) -> Column:
    """Days named MON to SUN, the first element winning when a name repeats."""
    days = _days(doc)
    names = F.transform(days, lambda x: x.day)
    return F.filter(days, lambda x: x.day.isin(*DAYS) & (
        F.call_function("array_position", names, x.day) == x.day_index + 1))


def _day_bands(x: Column) -> Column:
    """Bands of one kept day with a non-null label, the first winning when a label
    repeats. Label repeats are rare, so the quadratic first-occurrence filter only
    runs for days whose labels are not already distinct."""
    labels = x.bands.getField("timeBand")
    numbered = F.transform(x.bands, lambda b, j: F.struct(
        x.day.alias("day"), x.day_index.alias("day_index"), x.am.alias("am"),
        x.pm.alias("pm"), b.getField("timeBand").alias("timeBand"), j.alias("band_index"),
        b.getField("percentageOfBaseLine").alias("level")))
    labelled = F.filter(numbered, lambda y: y.timeBand.isNotNull())
    first_only = F.filter(numbered, lambda y: y.timeBand.isNotNull() & (
        F.call_function("array_position", labels, y.timeBand) == y.band_index + 1))
    distinct = F.size(F.array_distinct(labels)) == F.size(labels)
    return F.when(distinct, labelled).otherwise(first_only)


def profile(doc: Column) -> Column:
    """The cleaned profile of a parsed document as an array of
    ``struct(day, day_index, am, pm, timeBand, band_index, level)``.
    """
    return F.flatten(F.transform(_kept_days(doc), lambda x: F.coalesce(
        _day_bands(x), F.array().cast(PROFILE_TYPE))))


def profile_days(doc: Column) -> Column:
    """Kept days of a parsed document: ``struct(day, day_index, am, pm)``, first wins."""
    return F.transform(_kept_days(doc), lambda x: F.struct(
        x.day.alias("day"), x.day_index.alias("day_index"), x.am.alias("am"), x.pm.alias("pm")))


def latest_candidate_keys(messages: DataFrame) -> DataFrame:
    """Per topic, the latest message usable as a profile: timestampType 0 and a JSON
    object with a ``daysOfWeek`` array."""
    m = messages.where(F.col("timestampType") == 0)
    d = parse_profiles(m, ["daysOfWeek.dayOfWeek"])
    return latest_keys(d, when=F.col("doc.daysOfWeek").isNotNull())


def latest_documents(messages: DataFrame) -> DataFrame:
    """The latest profile message of each topic, parsed. Columns: message key,
    ``timestamp``, ``doc``."""
    keys = latest_candidate_keys(messages)
    latest = pick_messages(messages, keys)
    return parse_profiles(latest).select(*MESSAGE_KEY, "timestamp", "doc")


def latest_profile(messages: DataFrame) -> DataFrame:
    """Each topic's current profile: one row per topic, day and band label."""
    docs = latest_documents(messages)
    rows = docs.select("topic", F.col("doc.naptan").alias("station"),
                       F.explode(profile(F.col("doc"))).alias("p"))
    return rows.select("topic", "station", "p.day", "p.day_index", "p.am", "p.pm",
                       "p.timeBand", "p.band_index", "p.level")


def message_profiles(messages: DataFrame,
                     digest: Callable[[Column], Column] | None = None) -> DataFrame:
    """Every usable profile message with its cleaned profile array ``profile``.

    With ``digest``, a function of that array, the messages have its result as ``digest``
    in place of the profile, and no profile is shuffled to find replayed copies.
    """
    m = messages.where(F.col("timestampType") == 0)
    d = parse_profiles(m)
    cleaned = profile(F.col("doc"))
    narrow = d.select(*MESSAGE_KEY, "timestamp",
                      digest(cleaned).alias("digest") if digest else cleaned.alias("profile"),
                      F.col("doc.daysOfWeek").isNotNull().alias("_usable"))
    # Filtering after the dedup keeps the parse in the parallel stage: a filter on
    # the parsed document would be moved below the scan's redistribution.
    return distinct_messages(narrow).where(F.col("_usable")).drop("_usable")


def day_arrays(messages: DataFrame) -> DataFrame:
    """Per message, the day attributes as aligned arrays: ``dayOfWeek``,
    ``amPeakTimeBand``, ``pmPeakTimeBand`` and ``timeBands`` (an array per day)."""
    d = parse_profiles(messages)
    days = F.col("doc.daysOfWeek")
    narrow = d.select(*MESSAGE_KEY,
                      days.getField("dayOfWeek").alias("dayOfWeek"),
                      days.getField("amPeakTimeBand").alias("amPeakTimeBand"),
                      days.getField("pmPeakTimeBand").alias("pmPeakTimeBand"),
                      days.getField("timeBands").alias("timeBands"))
    return distinct_messages(narrow)
