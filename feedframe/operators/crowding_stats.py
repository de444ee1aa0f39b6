"""Analytics over current crowding profiles and their history.

Inputs are the rows of ``crowding.latest_profile`` (one per topic, day and band of
each topic's latest message) or ``crowding.message_profiles`` (every usable
message with its cleaned profile array).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedframe.functions.time import utc_date
from feedframe.operators import crowding
from feedframe.operators.crowding import (
    WEEKDAYS, latest_documents, message_profiles, profile_days)
from feedframe.operators.joins import small_side
from feedframe.operators.messages import pick_messages
from feedframe.operators.sequence import hour_bucket, with_previous
from feedframe.schemas import MESSAGE_KEY
from feedframe.session import materialize

LABEL = r"^(\d\d:\d\d)-(\d\d:\d\d)$"


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _first_greatest(value: str, level: str = "level", index: str = "band_index") -> Column:
    """``value`` of the row with the greatest non-null level, ties to the smallest index."""
    return F.max_by(F.when(F.col(level).isNotNull(), F.col(value)),
                    F.when(F.col(level).isNotNull(), F.struct(F.col(level), -F.col(index))))


def peak_band(lp: DataFrame) -> DataFrame:
    g = lp.groupBy("topic", "day").agg(
        _first_greatest("timeBand").alias("peak_band"),
        F.max("level").alias("peak_level"),
        F.count(F.lit(1)).alias("bands"))
    return g.where(F.col("peak_level").isNotNull())


def _start(label: Column) -> Column:
    return F.when(label.rlike(LABEL), F.regexp_extract(label, LABEL, 1))


def _end(label: Column) -> Column:
    return F.when(label.rlike(LABEL), F.regexp_extract(label, LABEL, 2))


def _within(busiest: Column, declared: Column) -> Column:
    ok = (_start(busiest) >= _start(declared)) & (_end(busiest) <= _end(declared))
    return F.when(_start(busiest).isNotNull() & _start(declared).isNotNull(), ok)


def peak_label_check(messages: DataFrame, lp: DataFrame) -> DataFrame:
    """Declared am/pm peak bands against the busiest bands of the same current profile."""
    docs = latest_documents(messages)
    days = docs.select("topic", F.explode(profile_days(F.col("doc"))).alias("d")).select(
        "topic", "d.day", F.col("d.am").alias("am_declared"), F.col("d.pm").alias("pm_declared"))
    start = _start(F.col("timeBand"))
    b = lp.where(start.isNotNull()).withColumn(
        "half", F.when(start < "12:00", "am").otherwise("pm"))
    am = b.where(F.col("half") == "am").groupBy("topic", "day").agg(
        _first_greatest("timeBand").alias("busiest_am"))
    pm = b.where(F.col("half") == "pm").groupBy("topic", "day").agg(
        _first_greatest("timeBand").alias("busiest_pm"))
    j = days.join(am, ["topic", "day"], "left").join(pm, ["topic", "day"], "left")
    return j.select(
        "topic", "day", "am_declared", "busiest_am",
        _within(F.col("busiest_am"), F.col("am_declared")).alias("am_ok"),
        "pm_declared", "busiest_pm",
        _within(F.col("busiest_pm"), F.col("pm_declared")).alias("pm_ok"))


def daily_summary(lp: DataFrame) -> DataFrame:
    lvl = F.col("level").cast("double")
    return lp.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("bands"),
        _count_if(F.col("level").isNull()).alias("null_levels"),
        F.avg(lvl).alias("mean_level"),
        F.max(lvl).alias("max_level"),
        _count_if(lvl >= 0.8).alias("busy_bands"),
        F.first(F.col("day").isin(*WEEKDAYS)).alias("weekday"))


def station_ranking(lp: DataFrame) -> DataFrame:
    """Stations ranked by the mean of their weekday daily peak levels.

    The final dense rank runs over one row per station, a table whose size is the
    number of stations, not the number of messages.
    """
    lvl = F.col("level").cast("double")
    weekday = F.col("day").isin(*WEEKDAYS)
    daily = (lp.where(weekday & lvl.isNotNull()).groupBy("topic", "day")
             .agg(F.max(lvl).alias("day_max")))
    peaks = daily.groupBy("topic").agg(F.avg("day_max").alias("weekday_peak"),
                                       F.count(F.lit(1)).cast("int").alias("days"))
    means = lp.groupBy("topic").agg(
        F.first("station", ignorenulls=True).alias("station"),
        F.avg(F.when(F.col("day").isin("SAT", "SUN"), lvl)).alias("we"),
        F.avg(F.when(weekday, lvl)).alias("wd"))
    j = peaks.join(means, "topic")
    ratio = F.when(F.col("wd") != 0, F.col("we") / F.col("wd"))
    rank = F.dense_rank().over(Window.orderBy(F.col("weekday_peak").desc()))
    return j.select("topic", "station", "weekday_peak", "days", rank.cast("int").alias("rank"),
                    ratio.alias("weekend_ratio"))


def level_quantiles(lp: DataFrame, accuracy: int = 1_000) -> DataFrame:
    lvl = F.col("level").cast("double")
    q = F.percentile_approx(lvl, [0.5, 0.9], accuracy)
    return (lp.where(lvl.isNotNull()).groupBy("day", "timeBand")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("day", "timeBand", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def profile_entries(profile: Column) -> Column:
    """The part of a cleaned profile that is compared: its (day, band, level) entries."""
    return F.transform(profile, lambda p: F.struct(p.day.alias("day"), p.timeBand.alias("timeBand"),
                                                   p.level.alias("level")))


def profile_digest(profile: Column) -> Column:
    """Digest of a cleaned profile as a set of (day, band, level) entries."""
    return F.xxhash64(F.array_sort(profile_entries(profile)))


def distinct_profiles(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """``topic, digest, entries`` of the messages in ``keys``, each of which has its own digest."""
    found = message_profiles(pick_messages(messages, keys))
    return found.select("topic", profile_digest(F.col("profile")).alias("digest"),
                        profile_entries(F.col("profile")).alias("entries"))


def profile_changes(messages: DataFrame, first_changes: bool = True) -> DataFrame:
    """Messages whose profile differs from the previous message of the same topic.

    Only a digest of each profile travels through the ordered scan; the band-level
    comparison re-reads one message for each profile that came or went from the log
    (a broadcast semi-join), so the full profiles are not shuffled.
    """
    return changes(message_profiles(messages, profile_digest),
                   lambda keys: distinct_profiles(messages, keys), first_changes)


def stored_profile_changes(history: DataFrame, profiles: DataFrame,
                           first_changes: bool = True) -> DataFrame:
    """``profile_changes`` over stored digests of messages and the profiles they stand for."""
    return changes(history, lambda keys: profiles, first_changes)


def changes(digests: DataFrame, profiles_of: Callable[[DataFrame], DataFrame],
            first_changes: bool = True) -> DataFrame:
    """Change rows from the profile digests of messages (key, timestamp, digest).

    Messages are ordered per topic by (timestamp, partition, offset) in hour buckets,
    so a hot topic spreads over tasks. ``profiles_of(keys)`` returns the profiles
    (topic, digest, entries) of the given messages, one for each digest, and may return
    others. With ``first_changes`` the first message of each topic counts as a change
    (all its bands changed).
    """
    d = materialize(digests.select(*MESSAGE_KEY, "timestamp", "digest"))
    order = ["timestamp", "partition", "offset"]
    p = with_previous(d, ["topic"], order, ["partition", "offset", "digest"],
                      hour_bucket("timestamp"))
    if first_changes:
        changed = p.where(F.col("prev").isNull() | (F.col("digest") != F.col("prev.digest")))
    else:
        changed = p.where(F.col("prev").isNotNull() & (F.col("digest") != F.col("prev.digest")))
    pairs = small_side(changed)
    # Each change needs two profiles: its own (new) and the one before, which a first message lacks.
    own = F.struct(F.lit(True).alias("new"), "digest", F.struct("partition", "offset").alias("at"))
    before = F.struct(F.lit(False).alias("new"), F.col("prev.digest").alias("digest"),
                      F.struct("prev.partition", "prev.offset").alias("at"))
    sides = pairs.select(*MESSAGE_KEY, "timestamp", F.inline(F.array(own, before)))
    sides = sides.where(F.col("digest").isNotNull())
    keys = sides.groupBy("topic", "digest").agg(F.min("at").alias("at")).select("topic", "at.*")
    # Both profiles of a change move to one task whole; all that follows happens there.
    both = (sides.drop("at").join(profiles_of(keys), ["topic", "digest"])
            .repartition(*MESSAGE_KEY))
    bands = both.select(*MESSAGE_KEY, "timestamp", "new", F.explode_outer("entries").alias("e"))
    levels = bands.groupBy(*MESSAGE_KEY, "timestamp", "e.day", "e.timeBand").agg(
        F.count(F.lit(1)).alias("in"),
        F.max(F.when(F.col("new"), F.col("e.level"))).alias("cur"),
        F.max(F.when(~F.col("new"), F.col("e.level"))).alias("old"))
    differs = F.col("timeBand").isNotNull() & (
        (F.col("in") < 2) | ~F.col("cur").eqNullSafe(F.col("old")))
    return levels.groupBy(*MESSAGE_KEY, "timestamp").agg(
        F.count_if(differs).alias("changed_bands"),
        F.max(F.abs(F.col("cur").cast("double") - F.col("old").cast("double"))).alias("max_shift"))


def level_anomalies(mp: DataFrame, lp: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Current levels that depart from the median of the same band over all snapshots.

    The median is exact: per (topic, day, band) the history is grouped and its
    middle value(s) taken with ``percentile`` (exact, interpolating between the two
    middle values), aggregated map-side first.
    """
    hist = mp.select("topic", F.explode("profile").alias("p")).select(
        "topic", "p.day", "p.timeBand", F.col("p.level").cast("double").alias("level"))
    hist = hist.where(F.col("level").isNotNull())
    med = hist.groupBy("topic", "day", "timeBand").agg(
        F.percentile("level", 0.5).alias("median"), F.count(F.lit(1)).alias("messages"))
    cur = lp.select("topic", "day", "timeBand", F.col("level").cast("double").alias("current"))
    j = cur.join(med, ["topic", "day", "timeBand"])
    return j.where(F.col("current").isNotNull() & F.col("median").isNotNull()
                   & (F.abs(F.col("current") - F.col("median")) > threshold)).select(
        "topic", "day", "timeBand", "current", "median", "messages")


def weekly_levels(archive: DataFrame) -> DataFrame:
    """``station, week, day, timeBand, level``: one row for each level of a station's weekly profiles.

    ``archive(snapshot_id, station, captured_at, daysOfWeek)`` may hold several snapshots a
    week; the latest one with days counts. ``week`` is a Monday. Of a repeated band the first
    counts; null and NaN levels are left out.
    """
    # Labels and levels of a day apart: the labels are much the same every day and week, and
    # compress to little in the shuffle when no levels stand between them.
    days = F.transform(F.filter("daysOfWeek", lambda d: d.timeBands.isNotNull()), lambda d: F.struct(
        crowding._norm_day(d.dayOfWeek).alias("day"), d.timeBands.timeBand.alias("timeBands"),
        d.timeBands.percentageOfBaseLine.alias("levels")))
    weeks = (archive.where((F.size("daysOfWeek") > 0) & F.col("captured_at").isNotNull())
             .withColumn("week", F.trunc(utc_date("captured_at"), "week")).withColumn("days", days)
             .groupBy("station", "week")
             .agg(F.max_by("days", F.struct("captured_at", "snapshot_id")).alias("days")))
    named = F.filter("days", lambda d: d.day.isin(*crowding.DAYS))
    bands = F.filter(F.flatten(F.transform(named, lambda d: F.transform(d.timeBands, lambda label, i: F.struct(
        d.day.alias("day"), label.alias("timeBand"), F.get(d.levels, i).alias("level"))))), lambda b: b.timeBand.isNotNull())
    # Repeats are rare, so the quadratic search for first bands only runs where there are some.
    # A key is a day of three letters and a label.
    firsts = F.filter("bands", lambda b, i: F.array_position("keys", F.concat(b.day, b.timeBand)) == i + 1)
    distinct = F.size(F.array_distinct("keys")) == F.size("keys")
    rows = (weeks.select("station", "week", bands.alias("bands"))
            .withColumn("keys", F.transform("bands", lambda b: F.concat(b.day, b.timeBand)))
            .select("station", "week", F.when(distinct, F.col("bands")).otherwise(firsts).alias("bands"))
            .select("station", "week", F.explode_outer("bands").alias("band")))
    return (rows.select("station", "week", "band.day", "band.timeBand", F.col("band.level").cast("double").alias("level"))
            .where(F.col("level").isNotNull() & ~F.isnan("level")))


def weekly_baseline(archive: DataFrame) -> DataFrame:
    """Median level of each station, day and band over the weeks of a season, and of all
    seasons (``season`` null). Seasons start in March, June, September and December."""
    season = F.add_months(F.trunc(F.add_months("week", -2), "quarter"), 2)
    keys = ["station", "day", "timeBand"]
    return (weekly_levels(archive).withColumn("season", season)
            .groupingSets([[*keys, "season"], keys], *keys, "season")
            .agg(F.count(F.lit(1)).alias("weeks"), F.median("level").alias("baseline")))
