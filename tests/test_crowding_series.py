import itertools
import statistics
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedframe.operators.crowding_series import cheapest_cuts, forecast, level_shifts, predicted
from feedframe.operators.crowding_stats import weekly_levels
from feedframe.plans import crowding_jobs

ARCHIVE = ("snapshot_id bigint, station string, captured_at timestamp, daysOfWeek array<struct<dayOfWeek:string,"
           "amPeakTimeBand:string,pmPeakTimeBand:string,timeBands:array<struct<timeBand:string,percentageOfBaseLine:float>>>>")
FIRST = datetime(2024, 1, 1, 9)


def archive(spark, levels):
    """One snapshot a week for each station, with its levels in one band of Mondays."""
    rows = [(1000 * i + w, station, FIRST + timedelta(weeks=w), [("mon ", None, None, [("08:00-08:15", level)])])
            for i, (station, own) in enumerate(levels.items()) for w, level in enumerate(own)]
    return spark.createDataFrame(rows, ARCHIVE)


def test_weekly_levels_of_odd_profiles_group_once(spark):
    """Made-up profiles: repeated, unnamed and missing days and bands, and a week with several snapshots."""
    day = lambda name, *bands: (name, None, None, list(bands))
    odd = [None, day(" mon", ("a", 1.0), ("a", 2.0), (None, 3.0), None, ("b", float("nan"))), day("MON", ("a", 9.0), ("c", 4.0)),
           ("TUE", None, None, None), day("Holiday", ("a", 1.0)), day(None, ("a", 1.0)), day("wed", ("a", None), ("a", 5.0)), day("Sun")]
    rows = [(1, "s", FIRST, [day("MON", ("a", 7.0), ("z", 7.0))]), (2, "s", FIRST + timedelta(days=1), odd), (2, "s", FIRST + timedelta(days=1), odd),
            (3, "s", FIRST + timedelta(days=2), []), (4, "s", FIRST + timedelta(days=3), None), (5, "s", FIRST + timedelta(weeks=1), [None])]
    levels = weekly_levels(spark.createDataFrame(rows, ARCHIVE))
    assert sorted(tuple(r) for r in levels.collect()) == [("s", FIRST.date(), "MON", "a", 1.0), ("s", FIRST.date(), "MON", "c", 4.0)]
    assert levels._jdf.queryExecution().sparkPlan().toString().count("Aggregate(") == 2  # the two halves of one


def test_forecast_beats_the_median_on_the_archive(spark, data_root):
    base = f"{data_root}/sf0.01"
    table = spark.read.parquet(f"{base}/crowding_archive.parquet")
    found = crowding_jobs.crowding_forecast(spark, base).toPandas()
    levels = weekly_levels(table).toPandas()
    past = levels[levels["week"] < found["week"].min()]
    keys = ["station", "day", "timeBand"]
    median = past.groupby(keys)["level"].median().rename("median").reset_index()
    assert len(found) == 4 * len(median) and not found.duplicated([*keys, "week"]).any()
    assert np.isfinite(found["level"]).all() and (found["level"] >= 0).all()
    held = found.merge(levels, on=[*keys, "week"], suffixes=("", "_true")).merge(median, on=keys)
    assert (held["level"] - held["level_true"]).abs().mean() <= 0.6 * (held["median"] - held["level_true"]).abs().mean()


def test_later_snapshots_change_no_forecast(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/crowding_archive.parquet")
    week = date(2025, 9, 1)
    before = {tuple(r) for r in forecast(table.where("captured_at < '2025-09-01'"), week).collect()}
    changed = table.withColumn("daysOfWeek", F.when(F.col("captured_at") < "2025-09-01", F.col("daysOfWeek")))
    assert before and before == {tuple(r) for r in forecast(table, week).collect()} == {tuple(r) for r in forecast(changed, week).collect()}


def test_forecasts_of_odd_series(spark):
    weeks = np.arange(104)
    cycle = np.exp(0.3 + 0.002 * weeks + 0.4 * np.cos(2 * np.pi * weeks / 52.18))
    spoilt = np.where(weeks % 20 == 3, 0.0, np.where(weeks % 15 == 4, 2 * cycle, cycle))
    levels = {"cycle": spoilt[:100].tolist(), "closed": [0.0] * 30 + [0.4], "short": [0.5], "few": [0.5, 0.7, 0.6],
              "endless": [float("inf")] * 3, "none": [None, float("nan")]}
    rows = forecast(archive(spark, levels), FIRST.date() + timedelta(weeks=100)).collect()
    found = {s: [r.level for r in sorted(rows, key=lambda r: r.week) if r.station == s] for s in levels}
    assert found["cycle"] == pytest.approx(cycle[100:].tolist(), rel=0.05)
    assert found["closed"] == [0.0] * 4 == found["endless"] and found["none"] == []
    assert found["short"] == pytest.approx([0.5] * 4) and all(0.5 <= x <= 0.7 for x in found["few"])
    assert {r.week for r in rows} == {FIRST.date() + timedelta(weeks=100 + k) for k in range(4)}


def every_cut(values, fee):
    """The cheapest of all ways of cutting, by trying each."""
    def cost(cuts):
        parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
        return sum(abs(x - statistics.median(p)) for p in parts for x in p) + fee * len(cuts)
    return min((cuts for k in range(len(values)) for cuts in itertools.combinations(range(1, len(values)), k)),
               key=lambda cuts: (cost(cuts), len(cuts), cuts))


def test_cuts_equal_trying_every_one():
    rng = np.random.default_rng(6)
    for n in range(1, 10):
        values = rng.integers(0, 4, (60, n)) * rng.integers(1, 30, (60, 1)) + rng.integers(0, 2, (60, n))
        fee = rng.integers(0, 40, 60)
        found = [tuple(np.flatnonzero(b)[1:].tolist()) for b in cheapest_cuts(values, fee)]
        assert found == [every_cut(v.tolist(), int(f)) for v, f in zip(values, fee)]


def test_shifts_pass_over_short_closures(spark):
    levels = {"moved": [0.5] * 20 + [0.0] + [0.5] * 9 + [1.2, 1.0] * 10, "calm": [0.3, 0.31] * 20, "rounded": [0.0625, None, 0.0625], "endless": [float("inf")]}
    rows = sorted(tuple(r) for r in level_shifts(archive(spark, levels)).collect())
    monday = "08:00-08:15"
    assert rows == [("calm", "MON", monday, 1, FIRST.date(), 40, 0.305), ("moved", "MON", monday, 1, FIRST.date(), 30, 0.5),
                    ("moved", "MON", monday, 2, FIRST.date() + timedelta(weeks=30), 20, 1.1), ("rounded", "MON", monday, 1, FIRST.date(), 2, 0.063)]


def test_no_series():
    assert predicted(np.zeros((0, 1)), np.zeros((0, 1)), np.arange(4.0)).shape == (0, 4)
