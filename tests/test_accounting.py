"""Poll accounting, delivery audit and seasonal baselines against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median

from feedframe.plans import crowding_jobs, fetch_jobs
from tests import brute
from tests.conftest import naive


def _one_per(rows, key):
    return {r[key]: r for r in rows}.values()


def test_poll_accounting(spark, tables_dir):
    period = {f["feed_id"]: f["poll_seconds"] for f in brute.load(tables_dir, "feeds")}
    due, started, polls = Counter(), Counter(), defaultdict(bool)
    for r in _one_per(brute.load(tables_dir, "poll_counts"), "count_id"):
        due[r["feed_id"], r["day"]] += r["due"] or 0
        started[r["feed_id"], r["day"]] += r["started"] or 0
    for r in brute.distinct_fetches(brute.load(tables_dir, "fetch_log")):
        if r["feed_id"] in period:
            polls[r["feed_id"], r["poll_id"]] |= brute.fetch_class(r) == "json_ok"
    logged, delivered = Counter(), Counter()
    for (feed, poll), ok in polls.items():
        day = date(1970, 1, 1) + timedelta(days=poll * period[feed] // 86400)
        logged[feed, day] += 1
        delivered[feed, day] += ok
    want = {(*k, due[k] if k in due else None, started[k] if k in due else None, logged[k], delivered[k],
             due[k] - started[k] if k in due else None, started[k] - logged[k] if k in due else None)
            for k in due.keys() | logged.keys()}
    assert {tuple(r) for r in fetch_jobs.poll_accounting(spark, tables_dir).collect()} == want


def test_delivery_audit(spark, tables_dir):
    fetched = {r["fetch_id"]: r for r in brute.distinct_fetches(brute.load(tables_dir, "fetch_log"))}
    sends = defaultdict(list)
    for r in _one_per(brute.load(tables_dir, "send_log"), "send_id"):
        sends[r["fetch_id"]].append(r)
    want = {}
    for i in fetched.keys() | sends.keys():
        f, acked = fetched.get(i), [s for s in sends[i] if s["acked_at"] is not None]
        fine = f and f["error"] is None and f["status_code"] is not None and brute.fetch_class(f) in ("json_ok", "json_error")
        status = ("unlogged" if not f else "unexpected" if not fine and acked else "rejected" if not fine
                  else "lost" if not acked else "misrouted" if any(s["topic"] != f["topic"] for s in acked)
                  else "repeated" if len(acked) > 1 else "landed")
        want[i] = (f and f["topic"], len(sends[i]), len(acked), min((naive(s["acked_at"]) for s in acked), default=None), status)
    got = {r.fetch_id: tuple(r)[1:] for r in fetch_jobs.delivery_audit(spark, tables_dir).collect()}
    assert got == want


def test_weekly_baseline(spark, tables_dir):
    latest = {}
    for r in brute.load(tables_dir, "crowding_archive"):
        if r["daysOfWeek"] and r["captured_at"]:
            at = naive(r["captured_at"])
            week = (at - timedelta(days=at.weekday())).date()
            key = (r["station"], week)
            latest[key] = max(latest.get(key, (at, r["snapshot_id"], None)), (at, r["snapshot_id"], r["daysOfWeek"]), key=lambda x: (x[:2], x[2] is not None))
    levels = defaultdict(list)
    for (station, week), (_, _, days) in latest.items():
        first = {}
        for d in days:
            name = ((d or {}).get("dayOfWeek") or "").strip().upper()
            for b in (d or {}).get("timeBands") or []:
                if name in ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN") and b and b["timeBand"] is not None:
                    first.setdefault((name, b["timeBand"]), b["percentageOfBaseLine"])
        month = week.month // 3 * 3
        season = date(week.year, month, 1) if month else date(week.year - 1, 12, 1)
        for k, v in first.items():
            if v is not None and not math.isnan(v):
                levels[station, *k, season].append(v)
                levels[station, *k, None].append(v)
    rows = crowding_jobs.crowding_weekly_baseline(spark, tables_dir).collect()
    got = {(r.station, r.day, r.timeBand, r.season): (r.weeks, round(r.baseline, 9)) for r in rows}
    assert len(got) == len(rows)
    assert got == {k: (len(v), round(median(v), 9)) for k, v in levels.items()}


def test_day_arrays(spark, tables_dir):
    want = {}
    for m in brute.distinct_messages(brute.load(tables_dir, "topic_log")):
        if m["topic"].startswith("crowding-"):
            days = brute.as_list(brute.get(brute.doc_of(m["value"]), "daysOfWeek"))
            want[m["topic"], m["partition"], m["offset"]] = None if days is None else [brute.as_text(brute.get(d, "dayOfWeek")) for d in days]
    rows = crowding_jobs.crowding_day_arrays(spark, tables_dir).collect()
    assert {tuple(r)[:3]: r.dayOfWeek for r in rows} == want
    assert all(r.dayOfWeek is None or len(r.dayOfWeek) == len(r.amPeakTimeBand) == len(r.pmPeakTimeBand) == len(r.timeBands) for r in rows)
