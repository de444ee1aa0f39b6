"""Fetch-log reports against plain-Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

from feedframe.plans import fetch_jobs
from tests import brute
from tests.conftest import naive


def _attempts(tables_dir):
    rows = brute.distinct_fetches(brute.load(tables_dir, "fetch_log"))
    for r in rows:
        r["class"] = brute.fetch_class(r)
        r["fetched_at"] = naive(r["fetched_at"])
    return rows


def test_fetch_outcomes_classes(spark, tables_dir):
    want = {r["fetch_id"]: (r["class"], None if r["body"] is None else len(r["body"].encode()))
            for r in _attempts(tables_dir)}
    got = {r["fetch_id"]: (r["class"], r["body_bytes"])
           for r in fetch_jobs.fetch_outcomes(spark, tables_dir).collect()}
    assert got == want


def test_health_hourly(spark, tables_dir):
    g = defaultdict(list)
    for r in _attempts(tables_dir):
        g[(r["feed_id"], r["fetched_at"].replace(minute=0, second=0, microsecond=0))].append(r)
    want = {}
    for k, rs in g.items():
        el = [r["elapsed_ms"] for r in rs if r["status_code"] is not None]
        want[k] = (len(rs), len({r["poll_id"] for r in rs}),
                   len({r["poll_id"] for r in rs if r["class"] == "json_ok"}),
                   sum(r["class"] == "transport" for r in rs),
                   sum(r["status_code"] == 429 for r in rs),
                   sum(r["status_code"] is not None and 500 <= r["status_code"] <= 599 for r in rs),
                   round(sum(el) / len(el), 6) if el else None, max(el) if el else None)
    got = {(r["feed_id"], r["hour"]): tuple(
        round(x, 6) if isinstance(x, float) else x for x in r[2:])
        for r in fetch_jobs.feed_health_hourly(spark, tables_dir).collect()}
    assert got == want


def test_poll_gaps(spark, tables_dir):
    ok = defaultdict(lambda: defaultdict(list))
    for r in _attempts(tables_dir):
        if r["class"] == "json_ok":
            ok[r["feed_id"]][r["poll_id"]].append(r["fetched_at"])
    want = {}
    for feed, polls in ok.items():
        ids = sorted(polls)
        for a, b in zip(ids, ids[1:]):
            if b - a > 1:
                want[(feed, a)] = (b, b - a - 1, (min(polls[b]) - max(polls[a])).total_seconds())
    got = {(r["feed_id"], r["from_poll"]): (r["to_poll"], r["missed"], r["gap_seconds"])
           for r in fetch_jobs.feed_poll_gaps(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and abs(got[k][2] - want[k][2]) < 1e-6


def test_freshness_and_audit(spark, tables_dir):
    feeds = brute.load(tables_dir, "feeds")
    att = _attempts(tables_dir)
    log_end = max(naive(r["fetched_at"]) for r in brute.load(tables_dir, "fetch_log"))
    fresh = {r["feed_id"]: r for r in fetch_jobs.feed_freshness(spark, tables_dir).collect()}
    audit = {r["feed_id"]: r for r in fetch_jobs.feed_config_audit(spark, tables_dir).collect()}
    assert fresh.keys() == {f["feed_id"] for f in feeds if f["enabled"]}
    assert audit.keys() == {f["feed_id"] for f in feeds}
    topics = defaultdict(int)
    for f in feeds:
        topics[f["topic"]] += 1
    for f in feeds:
        mine = [a for a in att if a["feed_id"] == f["feed_id"]]
        oks = [a["fetched_at"] for a in mine if a["class"] == "json_ok"]
        a = audit[f["feed_id"]]
        assert a["attempts"] == len(mine) and a["successes"] == len(oks)
        assert a["topic_shared"] == (topics[f["topic"]] > 1)
        assert a["unreachable"] == (bool(mine) and all(x["class"] == "transport" for x in mine))
        assert a["insecure"] == f["url"].lower().startswith("http://")
        assert a["kind_topic_mismatch"] == (not f["topic"].startswith(f["kind"] + "-")
                                            and f["topic"] != f["kind"])
        if f["enabled"]:
            r = fresh[f["feed_id"]]
            assert r["last_success"] == (max(oks) if oks else None)
            if oks:
                stale_s = (log_end - max(oks)).total_seconds()
                assert abs(r["stale_s"] - stale_s) < 1e-6
                assert r["stale"] == (stale_s > 10 * f["poll_seconds"])
            else:
                assert r["stale"] and r["stale_s"] is None


def test_latency_quantiles_within_rank_error(spark, tables_dir):
    per = defaultdict(list)
    for r in _attempts(tables_dir):
        if r["status_code"] is not None:
            per[r["feed_id"]].append(r["elapsed_ms"])
    got = {r["feed_id"]: r for r in fetch_jobs.fetch_latency_quantiles(spark, tables_dir).collect()}
    assert got.keys() == per.keys()
    for feed, xs in per.items():
        n = len(xs)
        r = got[feed]
        assert r["n"] == n and r["p50"] <= r["p95"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            assert sum(x < v for x in xs) <= math.ceil((q + 0.01) * n)
            assert sum(x <= v for x in xs) >= math.floor((q - 0.01) * n)
