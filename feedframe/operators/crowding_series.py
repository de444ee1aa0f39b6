"""Weekly crowding levels as time series: forecasts and lasting shifts.

A series holds the levels of one station, day of the week and time band over the archived
weeks. Spark gathers each series in one row, so the work spreads evenly over tasks however
the stations differ; a task then works on a block of series at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.functions.time import utc_date
from feedframe.operators.crowding_stats import weekly_levels

KEYS = ["station", "day", "timeBand"]
#: Series that are worked on at a time.
BLOCK = 512

#: Weeks in a year, for the yearly cycle.
YEAR = 365.25 / 7
#: Differences of a logarithm beyond which a level pulls no harder, about 5%.
USUAL = 0.05
#: Counts like so many weeks without trend or cycle, which keeps short series near their median.
CALM = 1.0
ROUNDS = 20


def series(levels: DataFrame) -> DataFrame:
    """Rows of ``weekly_levels`` as ``station, day, timeBand, weeks, levels`` in week order."""
    # Both lists are in the order in which the rows came; apart they are smaller than a list of pairs.
    lists = levels.groupBy(*KEYS).agg(F.collect_list("week").alias("week"), F.collect_list("level").alias("level"))
    return (lists.select(*KEYS, F.array_sort(F.arrays_zip("week", "level")).alias("s"))
            .select(*KEYS, F.col("s.week").alias("weeks"), F.col("s.level").alias("levels")))


def _by_block(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                yield work(batch.slice(start, BLOCK))
    return run


def _padded(lists: pa.ListArray) -> np.ndarray:
    """Lists of numbers as the rows of one table, filled up with NaN."""
    size = lists.value_lengths().to_numpy()
    table = np.full((len(lists), size.max(initial=1)), np.nan)
    table[np.arange(table.shape[1]) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return table


def _features(week: np.ndarray) -> np.ndarray:
    """A constant, the trend in years, and two yearly waves."""
    turn = 2 * np.pi * week / YEAR
    return np.stack([np.ones_like(week), week / YEAR, np.cos(turn), np.sin(turn), np.cos(2 * turn), np.sin(2 * turn)], axis=-1)


def predicted(week: np.ndarray, level: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Levels of the weeks ``ahead`` for each row of past weeks and levels (NaN: none).

    Fits the logarithm of the levels above zero by a trend and a yearly cycle. Levels off the
    curve, as in weeks of events, pull no harder than usual ones. A series that is zero in
    most weeks stays zero. No forecast leaves the range of the levels seen.
    """
    known = np.isfinite(level) & (level > 0)
    y = np.log(np.where(known, level, 1.0))
    x = _features(np.where(known, week, 0.0))
    calm = np.diag([1e-6] + [CALM] * (x.shape[2] - 1))
    start = np.nan_to_num(np.nanmedian(np.where(known.any(1, keepdims=True) & ~known, np.nan, y), axis=1))
    off = y - start[:, None]
    for _ in range(ROUNDS):
        weight = known * np.minimum(1.0, USUAL / np.maximum(np.abs(off), 1e-12))
        weighted = x * weight[..., None]
        fit = np.linalg.solve(weighted.transpose(0, 2, 1) @ x + calm, weighted.transpose(0, 2, 1) @ (y - start[:, None])[..., None])
        off = y - start[:, None] - (x @ fit)[..., 0]
    found = start[:, None] + (_features(ahead) @ fit)[..., 0]
    found = np.exp(np.clip(found, np.where(known, y, np.inf).min(1, keepdims=True), np.where(known, y, -np.inf).max(1, keepdims=True)))
    mostly_zero = 2 * known.sum(1) <= np.isfinite(level).sum(1)
    return np.where(mostly_zero[:, None], 0.0, found)


def forecast(archive: DataFrame, from_week: date | None = None, weeks: int = 4) -> DataFrame:
    """``station, week, day, timeBand, level`` for ``weeks`` weeks from the Monday ``from_week`` on.

    Only snapshots from before that week are used. By default the last forecast week is the
    one of the newest snapshot, so that the forecasts can be held against what came. Series
    without a level before ``from_week`` have no forecast; those with infinite levels only get 0.
    """
    first = F.lit(from_week).cast("date")
    if from_week is None:
        newest = archive.agg(F.trunc(utc_date(F.max("captured_at")), "week").alias("week")).first().week
        first = F.date_sub(F.lit(newest).cast("date"), 7 * (weeks - 1))
    past = series(weekly_levels(archive.where(utc_date("captured_at") < first)))
    past = past.withColumn("weeks", F.transform("weeks", lambda w: (F.datediff(w, first) / 7).cast("double")))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        level = predicted(_padded(batch.column("weeks")), _padded(batch.column("levels")), np.arange(weeks, dtype=float))
        return pa.record_batch([*(batch.column(k) for k in KEYS), pa.array(list(level), pa.list_(pa.float64()))], [*KEYS, "found"])

    rows = past.mapInArrow(_by_block(work), "station string, day string, timeBand string, found array<double>")
    return (rows.select(*KEYS, F.posexplode("found").alias("at", "level"))
            .select("station", F.date_add(first, F.col("at") * 7).alias("week"), "day", "timeBand", "level"))


def cheapest_cuts(values: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """For each row of whole numbers, where its cheapest way of cutting begins a segment.

    A segment costs the absolute differences from its median, and each one after the first
    the row's ``penalty`` as well. Ties go to fewer segments, then to earlier starts.
    """
    rows, n = values.shape
    # The cost of a sorted segment is its upper half less its lower half.
    cost = np.zeros((n, n, rows), np.int64)
    for size in range(2, n + 1):
        windows = np.sort(np.lib.stride_tricks.sliding_window_view(values, size, axis=1), axis=2)
        half = size // 2
        at = np.arange(n - size + 1)
        cost[at, at + size - 1] = (windows[:, :, size - half:].sum(2) - windows[:, :, :half].sum(2)).T
    # From the last entry back: cost and number of segments of the rest, and where the next one begins.
    rest, parts = np.zeros((n + 1, rows), np.int64), np.zeros((n + 1, rows), np.int64)
    following = np.zeros((n, rows), np.int64)
    fee = np.repeat(penalty[None], n + 1, axis=0)
    fee[n] = 0
    every = np.arange(rows)
    for i in range(n - 1, -1, -1):
        total = cost[i, i:] + fee[i + 1:] + rest[i + 1:]
        tied = np.where(total == total.min(0), parts[i + 1:], n + 1)
        best = tied.argmin(0)
        following[i] = i + 1 + best
        rest[i], parts[i] = total[best, every], 1 + parts[i + 1:][best, every]
    begins = np.zeros((rows, n), bool)
    at = np.zeros(rows, np.int64)
    while (open_rows := at < n).any():
        begins[every[open_rows], at[open_rows]] = True
        at[open_rows] = following[at[open_rows], every[open_rows]]
    return begins


def _twice_median(values: np.ndarray) -> int:
    """Twice the median, a whole number."""
    middle = np.sort(values)
    return int(middle[(len(values) - 1) // 2] + middle[len(values) // 2])


def level_shifts(archive: DataFrame) -> DataFrame:
    """``station, day, timeBand, segment, from_week, weeks, level``: spans of weeks with a lasting level.

    Levels count in whole thousandths. A new segment has to save 4 times the series' median
    in absolute differences, so that a closure or an event of a few weeks makes none. The
    segments are the cheapest of all ways of cutting the series. Infinite levels are left out.
    """
    levels = weekly_levels(archive).where(F.abs("level") < float("inf"))
    whole = series(levels.withColumn("level", F.floor(F.col("level") * 1000 + 0.5)))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("levels")
        size, flat, ends = lists.value_lengths().to_numpy(), lists.flatten().to_numpy(), None
        ends = np.cumsum(size)
        found: list[list[dict]] = [[] for _ in size]
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            values = flat[ends[own][:, None] - n + np.arange(n)]
            penalty = np.array([2 * _twice_median(v) for v in values])
            for i, row, begins in zip(own, values, cheapest_cuts(values, penalty)):
                starts = np.flatnonzero(begins).tolist()
                found[i] = [{"start": a, "weeks": b - a, "level": _twice_median(row[a:b]) / 2000} for a, b in zip(starts, [*starts[1:], int(n)])]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("weeks", pa.int64()), ("level", pa.float64())]))
        return pa.record_batch([*(batch.column(k) for k in [*KEYS, "weeks"]), pa.array(found, kind)], [*KEYS, "mondays", "found"])

    rows = whole.mapInArrow(_by_block(work), "station string, day string, timeBand string, mondays array<date>, found array<struct<start:int,weeks:bigint,level:double>>")
    return (rows.select(*KEYS, "mondays", F.posexplode("found").alias("at", "part"))
            .select(*KEYS, (F.col("at") + 1).alias("segment"), F.get("mondays", F.col("part.start")).alias("from_week"), "part.weeks", "part.level"))
