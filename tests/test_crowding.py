"""Crowding jobs against plain-Python versions and hand-written documents."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from feedframe.operators import crowding, crowding_stats
from feedframe.plans import crowding_jobs
from feedframe.session import materialize
from tests import brute


def _log(spark, payloads, topic="crowding-x"):
    rows = [(topic, 0, i, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    return (spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
            .withColumn("timestamp", F.lit("2026-03-02 00:00:00").cast("timestamp")
                        + F.make_dt_interval(mins=F.col("offset")))
            .withColumn("timestampType", F.lit(0)).withColumn("key", F.lit(None).cast("binary")))


GOLDEN = {"naptan": "ST1", "daysOfWeek": [
    {"dayOfWeek": "MON", "amPeakTimeBand": "08:00-10:00", "pmPeakTimeBand": "17:00-19:00",
     "timeBands": [{"timeBand": "08:00-08:15", "percentageOfBaseLine": 0.5},
                   {"timeBand": "08:15-08:30", "percentageOfBaseLine": 0.75}]},
    {"dayOfWeek": "TUE", "timeBands": []},
    {"dayOfWeek": "WED"}]}


def test_day_curves_golden_and_edges(spark):
    payloads = [json.dumps(GOLDEN), None, "", "{}", '{"message":"slow down"}', "<html>",
                '[{"naptan":"ST1"}]', '{"naptan":"ST1","daysOfWeek":[]}',
                '{"naptan":"ST1","daysOfWeek":{"dayOfWeek":"MON"}}', '{"daysOfWeek":[null]}',
                '{"daysOfWeek":[{"timeBands":[{"percentageOfBaseLine":"0.5"}]}]}',
                '{"daysOfWeek":[{"timeBands":[{"percentageOfBaseline":0.5}]}]}']
    rows = crowding.day_curves(_log(spark, payloads)).collect()
    per_msg = {}
    for r in rows:
        per_msg.setdefault(r["offset"], []).append(r)
    assert {k: len(v) for k, v in per_msg.items()} == {0: 3, 9: 1, 10: 1, 11: 1}
    g = sorted(per_msg[0], key=lambda r: r["day_index"])
    assert g[0]["timeBand"] == ["08:00-08:15", "08:15-08:30"]
    assert g[0]["percentageOfBaseLine"] == [0.5, 0.75]
    assert g[1]["timeBand"] == [] and g[2]["timeBand"] is None
    assert per_msg[9][0]["dayOfWeek"] is None and per_msg[9][0]["timeBand"] is None
    assert per_msg[10][0]["percentageOfBaseLine"] == [None]
    assert per_msg[11][0]["percentageOfBaseLine"] == [None]


def test_profile_cleaning_rules(spark):
    doc = {"naptan": "S", "daysOfWeek": [
        {"dayOfWeek": " mon ", "timeBands": [{"timeBand": "a", "percentageOfBaseLine": 1},
                                             {"timeBand": "a", "percentageOfBaseLine": 2},
                                             {"timeBand": None, "percentageOfBaseLine": 3},
                                             {"timeBand": "b", "percentageOfBaseLine": "x"}]},
        {"dayOfWeek": "MON", "timeBands": [{"timeBand": "c", "percentageOfBaseLine": 1}]},
        {"dayOfWeek": "Holiday", "timeBands": [{"timeBand": "d", "percentageOfBaseLine": 1}]},
        None, {"dayOfWeek": "tue"}]}
    rows = crowding.latest_profile(_log(spark, [json.dumps(doc)])).collect()
    got = sorted((r["day"], r["timeBand"], r["level"]) for r in rows)
    assert got == [("MON", "a", 1.0), ("MON", "b", None)]


def test_day_curves_match_brute(spark, tables_dir):
    want = brute.day_curves(brute.load(tables_dir, "topic_log"))
    got = {(r["topic"], r["partition"], r["offset"], r["day_index"]):
           (r["dayOfWeek"], r["timeBand"], r["percentageOfBaseLine"])
           for r in crowding_jobs.crowding_day_curves(spark, tables_dir).collect()}
    assert got == want


def test_latest_profile_matches_brute(spark, tables_dir):
    want = brute.latest_profile(brute.load(tables_dir, "topic_log"))
    got = {(r["topic"], r["day"], r["timeBand"]): (r["station"], r["level"])
           for r in crowding_jobs.crowding_latest_profile(spark, tables_dir).collect()}
    assert got == want


def test_profile_changes_match_brute(spark, tables_dir):
    want = brute.profile_changes(brute.load(tables_dir, "topic_log"))
    got = {(r["topic"], r["partition"], r["offset"]): (r["changed_bands"], r["max_shift"])
           for r in crowding_jobs.crowding_profile_changes(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k, (n, shift) in want.items():
        assert got[k][0] == n, k
        assert (got[k][1] is None) == (shift is None) and (
            shift is None or abs(got[k][1] - shift) < 1e-9), k


def test_profile_changes_shuffle_digests_only(spark, monkeypatch):
    passes = []

    def noted(df):
        passes.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(crowding_stats, "materialize", noted)
    log = _log(spark, [json.dumps(GOLDEN), json.dumps(GOLDEN), None, '{"daysOfWeek":[]}', json.dumps(GOLDEN)])
    rows = crowding_stats.profile_changes(log.unionAll(log)).collect()
    assert sorted((r.offset, r.changed_bands, r.max_shift) for r in rows) == [(0, 2, None), (3, 2, None), (4, 2, None)]
    assert set(re.findall(r"partial_first\((\w+)#", passes[0])) == {"timestamp", "digest", "_usable"}


def test_peak_and_summary_consistent_with_profile(spark, tables_dir):
    lp = brute.latest_profile(brute.load(tables_dir, "topic_log"))
    peaks = {(r["topic"], r["day"]): r for r in
             crowding_jobs.crowding_peak_band(spark, tables_dir).collect()}
    summary = {(r["topic"], r["day"]): r for r in
               crowding_jobs.crowding_daily_summary(spark, tables_dir).collect()}
    days = {}
    for (t, d, b), (_, level) in lp.items():
        days.setdefault((t, d), []).append(level)
    assert summary.keys() == days.keys()
    for k, levels in days.items():
        vals = [x for x in levels if x is not None]
        assert summary[k]["bands"] == len(levels)
        assert summary[k]["null_levels"] == len(levels) - len(vals)
        if vals:
            assert peaks[k]["peak_level"] == max(vals)
            assert abs(summary[k]["mean_level"] - sum(vals) / len(vals)) < 1e-9
        else:
            assert k not in peaks


def test_document_parse_matches_brute(spark, tables_dir, tmp_path):
    want = {}
    for r in brute.distinct_messages([x for x in brute.load(tables_dir, "topic_log")
                                      if x["topic"].startswith("crowding-")]):
        value = r["value"]
        text = None if value is None else brute.utf8(value)
        if value is None or (text is not None and text.strip(" \t\n\r") == ""):
            want[(r["topic"], r["partition"], r["offset"])] = None
            continue
        d = brute.doc_of(value) or {}
        days = brute.as_list(d.get("daysOfWeek"))
        want[(r["topic"], r["partition"], r["offset"])] = (
            brute.as_text(d.get("naptan")),
            None if days is None else [
                None if day is None else (
                    brute.as_text(brute.get(day, "dayOfWeek")),
                    None if brute.as_list(brute.get(day, "timeBands")) is None else [
                        None if b is None else (brute.as_text(brute.get(b, "timeBand")),
                                                brute.as_float32(brute.get(b, "percentageOfBaseLine")))
                        for b in day["timeBands"]])
                for day in days])
    got = {}
    for r in crowding_jobs.crowding_document_parse(spark, tables_dir,
                                                   output=str(tmp_path / "docs")).collect():
        doc = r["doc"]
        key = (r["topic"], r["partition"], r["offset"])
        if doc is None:
            got[key] = None
            continue
        got[key] = (doc["naptan"], None if doc["daysOfWeek"] is None else [
            None if day is None else (day["dayOfWeek"], None if day["timeBands"] is None else [
                None if b is None else (b["timeBand"], b["percentageOfBaseLine"])
                for b in day["timeBands"]])
            for day in doc["daysOfWeek"]])
    assert got == want
