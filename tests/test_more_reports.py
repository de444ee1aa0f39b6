"""Remaining reports: geometry checks, approximations, upserts and publishing."""

from __future__ import annotations

import json
import math
from collections import defaultdict

from feedframe.plans import crowding_jobs, ingest_jobs, stop_jobs
from tests import brute
from tests.conftest import naive


def _log(tables_dir):
    return brute.load(tables_dir, "topic_log")


def test_near_point_and_station_groups(spark, tables_dir):
    latest = brute.stop_latest(_log(tables_dir))
    lat, lon, radius = 48.61, 11.87, 500.0
    near = sorted((brute.haversine(lat, lon, s["lat"], s["lon"]), nid) for nid, s in latest.items()
                  if s["lat"] is not None and s["lon"] is not None)
    near = [(d, nid) for d, nid in near if d <= radius]
    got = stop_jobs.stops_near_point(spark, tables_dir).collect()
    assert [(r["naptanId"], r["rank"]) for r in sorted(got, key=lambda r: r["rank"])] == \
        [(nid, i + 1) for i, (_, nid) in enumerate(near)]
    groups = defaultdict(list)
    for nid, s in latest.items():
        if s["stationNaptan"] is not None:
            groups[s["stationNaptan"]].append((nid, s))
    got_g = {r["stationNaptan"]: r for r in stop_jobs.station_stop_groups(spark, tables_dir).collect()}
    assert got_g.keys() == groups.keys()
    for st, members in groups.items():
        g = got_g[st]
        lats = [s["lat"] for _, s in members if s["lat"] is not None]
        assert g["stops"] == len(members)
        assert g["open_stops"] == sum(bool(s["status"]) for _, s in members)
        assert g["stop_ids"] == sorted(n for n, _ in members)
        assert g["modes"] == sorted({m for _, s in members for m in (s["modes"] or []) if m is not None})
        assert g["line_ids"] == sorted({l for _, s in members for l in s["line_ids"]})
        assert (g["lat"] is None) == (not lats)
        if lats:
            assert abs(g["lat"] - sum(lats) / len(lats)) < 1e-9


def test_distance_check(spark, tables_dir):
    log = _log(tables_dir)
    feeds = brute.load(tables_dir, "feeds")
    best = {}
    for r in brute.distinct_messages([x for x in log if x["topic"].startswith("stops-")]):
        if r["timestampType"] != 0:
            continue
        sp = brute.as_list(brute.get(brute.doc_of(r["value"]), "stopPoints"))
        if sp is None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["topic"] not in best or k > best[r["topic"]][0]:
            best[r["topic"]] = (k, sp)
    by_topic = defaultdict(list)
    for f in feeds:
        if f["enabled"] and f["kind"] == "stops" and f["lat"] is not None and f["lon"] is not None:
            by_topic[f["topic"]].append(f)
    want = {}
    for t, (_, sp) in best.items():
        if len(by_topic.get(t, [])) != 1:
            continue
        f = by_topic[t][0]
        for s in sp:
            nid = brute.as_text(brute.get(s, "naptanId"))
            la, lo = brute.as_double(brute.get(s, "lat")), brute.as_double(brute.get(s, "lon"))
            if nid is None or la is None or lo is None or (t, nid) in want:
                continue
            rep = brute.decimal(s.get("distance"))
            comp = brute.haversine(f["lat"], f["lon"], la, lo)
            want[(t, nid)] = (rep, comp, rep is None or abs(rep - comp) > 25)
    got = {(r["topic"], r["naptanId"]): (r["reported_m"], r["computed_m"], r["bad"])
           for r in stop_jobs.stop_distance_check(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][2] == want[k][2]
        assert abs(got[k][1] - want[k][1]) < 1e-6


def test_distinct_stops_approx(spark, tables_dir):
    occ = [o for o in brute.stop_rows(_log(tables_dir), ts0_only=True) if o["naptanId"] is not None]
    per = defaultdict(lambda: (set(), set()))
    for o in occ:
        for day in (naive(o["timestamp"]).date(), None):
            per[day][0].add(o["naptanId"])
            per[day][1].add((o["topic"], o["partition"], o["offset"]))
    got = {r["day"]: (r["approx_stops"], r["messages"])
           for r in stop_jobs.distinct_stops_daily_approx(spark, tables_dir).collect()}
    assert got.keys() == per.keys()
    for k, (ids, msgs) in per.items():
        assert got[k][1] == len(msgs)
        assert abs(got[k][0] - len(ids)) <= 0.05 * len(ids)


def test_level_quantiles_rank_error(spark, tables_dir):
    groups = defaultdict(list)
    for (t, d, b), (_, level) in brute.latest_profile(_log(tables_dir)).items():
        if level is not None:
            groups[(d, b)].append(level)
    got = {(r["day"], r["timeBand"]): r
           for r in crowding_jobs.crowding_level_quantiles(spark, tables_dir).collect()}
    assert got.keys() == groups.keys()
    for k, xs in groups.items():
        r, n = got[k], len(xs)
        assert r["n"] == n and r["p50"] <= r["p90"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert sum(x < v for x in xs) <= math.ceil((q + 0.01) * n)
            assert sum(x <= v for x in xs) >= math.floor((q - 0.01) * n)


def test_band_rows(spark, tables_dir):
    want = {}
    for r in brute.distinct_messages([x for x in _log(tables_dir) if x["topic"].startswith("crowding-")]):
        d = brute.doc_of(r["value"])
        for i, day in enumerate(brute.as_list(brute.get(d, "daysOfWeek")) or []):
            if day is None:
                continue
            for j, b in enumerate(brute.as_list(brute.get(day, "timeBands")) or []):
                if b is None:
                    continue
                want[(r["topic"], r["partition"], r["offset"], i, j)] = (
                    brute.as_text(d.get("naptan")), brute.as_text(brute.get(day, "dayOfWeek")),
                    brute.as_text(brute.get(b, "timeBand")),
                    brute.as_float32(brute.get(b, "percentageOfBaseLine")))
    got = {(r["topic"], r["partition"], r["offset"], r["day_index"], r["band_index"]):
           (r["station"], r["dayOfWeek"], r["timeBand"], r["level"])
           for r in crowding_jobs.crowding_band_rows(spark, tables_dir).collect()}
    assert got == want


def test_dimension_upsert_equals_latest(spark, tables_dir, tmp_path):
    cols = ["naptanId", "commonName", "indicator", "stopLetter", "stopType", "stationNaptan",
            "status", "lat", "lon", "modes", "line_ids", "last_seen", "topic"]
    got = ingest_jobs.stop_dimension_upsert(spark, tables_dir, store=str(tmp_path / "dim"))
    want = stop_jobs.stop_latest(spark, tables_dir)
    def key(rows):
        return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)
    assert key(got.collect()) == key(want.collect())


def test_publish_round_trip(spark, tables_dir, tmp_path):
    latest = {r["naptanId"]: r for r in stop_jobs.stop_latest(spark, tables_dir).collect()}
    msgs = ingest_jobs.stop_latest_publish(spark, tables_dir, log_path=str(tmp_path / "log")).collect()
    assert len(msgs) == len(latest)
    for m in msgs:
        doc = json.loads(m["value"])
        s = latest[m["key"]]
        assert set(doc) == {"naptanId", "commonName", "indicator", "stopLetter", "stopType",
                            "stationNaptan", "status", "lat", "lon", "modes", "lineIds", "lastSeen"}
        assert doc["lineIds"] == s["line_ids"] and doc["commonName"] == s["commonName"]
        assert doc["lastSeen"] == s["last_seen"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def test_profile_clusters_cover_every_station(spark, tables_dir):
    lp = brute.latest_profile(_log(tables_dir))
    topics = {t for (t, d, b), (_, level) in lp.items() if level is not None}
    rows = crowding_jobs.crowding_profile_clusters(spark, tables_dir).collect()
    assert sorted(r["topic"] for r in rows) == sorted(topics)
    assert {r["shape"] for r in rows} <= {"commuter", "leisure", "flat"}
    by_cluster = defaultdict(set)
    for r in rows:
        by_cluster[r["cluster"]].add(r["shape"])
    assert all(len(s) == 1 for s in by_cluster.values())


def test_volume_windows_count_each_message_once(spark, tables_dir):
    from feedframe.plans import stream_jobs
    got = stream_jobs.topic_volume_stream(spark, tables_dir).collect()
    msgs = [r for r in brute.distinct_messages(_log(tables_dir)) if r["timestampType"] == 0]
    counts = defaultdict(lambda: [0, 0])
    for r in msgs:
        ts = naive(r["timestamp"])
        start = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
        counts[(r["topic"], start)][0] += 1
        counts[(r["topic"], start)][1] += len(r["value"] or b"")
    assert got
    for r in got:
        assert [r["messages"], r["bytes"]] == counts[(r["topic"], r["window_start"])]
