"""More reports against plain-Python versions of their definitions."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np

from feedframe.plans import crowding_jobs, stop_jobs, topic_jobs
from tests import brute
from tests.conftest import naive


def _log(tables_dir):
    return brute.load(tables_dir, "topic_log")


def test_station_ranking(spark, tables_dir):
    lp = brute.latest_profile(_log(tables_dir))
    per = defaultdict(lambda: defaultdict(list))
    station = {}
    for (t, d, b), (st, level) in lp.items():
        station[t] = st
        if level is not None:
            per[t][d].append(level)
    want = {}
    for t, days in per.items():
        maxima = [max(v) for d, v in days.items() if d in brute.DAYS[:5]]
        if not maxima:
            continue
        we = [x for d in ("SAT", "SUN") for x in days.get(d, [])]
        wd = [x for d in brute.DAYS[:5] for x in days.get(d, [])]
        ratio = None
        if we and wd and sum(wd) != 0:
            ratio = (sum(we) / len(we)) / (sum(wd) / len(wd))
        want[t] = (station[t], sum(maxima) / len(maxima), len(maxima), ratio)
    peaks = sorted({round(v[1], 12) for v in want.values()}, reverse=True)
    got = {r["topic"]: r for r in crowding_jobs.crowding_station_ranking(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for t, (st, peak, days, ratio) in want.items():
        r = got[t]
        assert r["station"] == st and r["days"] == days and abs(r["weekday_peak"] - peak) < 1e-9
        assert r["rank"] == peaks.index(round(peak, 12)) + 1
        assert (r["weekend_ratio"] is None) == (ratio is None)
        if ratio is not None:
            assert abs(r["weekend_ratio"] - ratio) < 1e-9


def test_level_anomalies(spark, tables_dir):
    log = _log(tables_dir)
    hist = defaultdict(list)
    for r, d in brute.crowding_candidates(log):
        for day, band, level, _, _ in brute.profile(d):
            if level is not None:
                hist[(r["topic"], day, band)].append(level)
    want = {}
    for (t, day, band), (_, cur) in brute.latest_profile(log).items():
        h = hist.get((t, day, band))
        if cur is None or not h:
            continue
        med = float(np.median(h))
        if abs(cur - med) > 0.1:
            want[(t, day, band)] = (cur, med, len(h))
    got = {(r["topic"], r["day"], r["timeBand"]): (r["current"], r["median"], r["messages"])
           for r in crowding_jobs.crowding_level_anomalies(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k][1] - want[k][1]) < 1e-9 and got[k][2] == want[k][2]


def test_equal_profiles_rank_by_topic_name(spark):
    from feedframe.operators.similarity import profile_similarity
    rows = [(f"t{i:03}", "MON", f"b{j}", 0.1 * (j * j % 7) + 0.013 * j) for i in range(24) for j in range(50)]
    ranked = profile_similarity(spark.createDataFrame(rows, "topic string, day string, timeBand string, level float")).collect()
    assert len(ranked) == 72
    for r in ranked:
        assert r.other_topic == [f"t{i:03}" for i in range(4) if f"t{i:03}" != r.topic][r["rank"] - 1]


def test_profile_similarity(spark, tables_dir):
    lp = brute.latest_profile(_log(tables_dir))
    vec = defaultdict(dict)
    for (t, d, b), (_, level) in lp.items():
        if level is not None:
            vec[t][(d, b)] = level
    want = {}
    for a in vec:
        cands = []
        for b in vec:
            if a == b:
                continue
            keys = vec[a].keys() & vec[b].keys()
            na = math.sqrt(sum(vec[a][k] ** 2 for k in keys))
            nb = math.sqrt(sum(vec[b][k] ** 2 for k in keys))
            if not keys or na == 0 or nb == 0:
                continue
            s = sum(vec[a][k] * vec[b][k] for k in keys) / (na * nb)
            cands.append((-s, b, len(keys)))
        cands.sort()
        for i, (s, b, n) in enumerate(cands[:3]):
            want[(a, i + 1)] = (b, -s, n)
    got = {(r["topic"], r["rank"]): (r["other_topic"], r["similarity"], r["shared"])
           for r in crowding_jobs.crowding_profile_similarity(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][2] == want[k][2], k
        assert abs(got[k][1] - want[k][1]) < 1e-9


def test_peak_label_check(spark, tables_dir):
    log = _log(tables_dir)
    best = {}
    for r, d in brute.crowding_candidates(log):
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["topic"] not in best or k > best[r["topic"]][0]:
            best[r["topic"]] = (k, d)
    label = re.compile(r"^(\d\d:\d\d)-(\d\d:\d\d)$")
    want = {}
    for t, (_, d) in best.items():
        prof = brute.profile(d)
        seen = []
        for day_el in d.get("daysOfWeek") or []:
            name = brute.as_text(brute.get(day_el, "dayOfWeek"))
            if name is None:
                continue
            day = brute._strip(name).upper()
            if day in brute.DAYS and day not in [s[0] for s in seen]:
                seen.append((day, brute.as_text(brute.get(day_el, "amPeakTimeBand")),
                             brute.as_text(brute.get(day_el, "pmPeakTimeBand"))))
        for day, am, pm in seen:
            bands = [(b, lv) for dd, b, lv, _, _ in prof if dd == day and lv is not None
                     and label.match(b)]

            def busiest(half):
                cands = [(b, lv) for b, lv in bands if (label.match(b).group(1) < "12:00") == half]
                if not cands:
                    return None
                top = max(lv for _, lv in cands)
                return next(b for b, lv in cands if lv == top)

            def within(b, declared):
                if b is None or declared is None or not label.match(declared):
                    return None
                s, e = label.match(b).groups()
                ds, de = label.match(declared).groups()
                return s >= ds and e <= de

            ba, bp = busiest(True), busiest(False)
            want[(t, day)] = (am, ba, within(ba, am), pm, bp, within(bp, pm))
    got = {(r["topic"], r["day"]): tuple(r[2:])
           for r in crowding_jobs.crowding_peak_label_check(spark, tables_dir).collect()}
    assert got == want


def test_stop_lines_properties_children(spark, tables_dir):
    log = _log(tables_dir)
    latest = brute.stop_latest(log)
    known = {o["naptanId"] for o in brute.stop_rows(log) if o["naptanId"] is not None}
    lines, props, kids = {}, {}, {}
    for nid, s in latest.items():
        st = s["_stop"]
        for el in brute.as_list(st.get("lines")) or []:
            lid = brute.as_text(brute.get(el, "id"))
            if lid is not None and (nid, lid) not in lines:
                lines[(nid, lid)] = tuple(brute.as_text(brute.get(el, f))
                                          for f in ("name", "routeType", "status"))
        for el in brute.as_list(st.get("additionalProperties")) or []:
            if not isinstance(el, dict):
                continue
            key = brute.as_text(el.get("key"))
            cat = brute.as_text(el.get("category"))
            if key is not None and (nid, cat, key) not in props:
                props[(nid, cat, key)] = (brute.as_text(el.get("value")),
                                          brute.as_text(el.get("sourceSystemKey")))
        for el in brute.as_list(st.get("children")) or []:
            cid = el if isinstance(el, str) else (
                brute.as_text(el.get("naptanId")) if isinstance(el, dict) else None)
            if cid is not None:
                kids[(nid, cid)] = cid in known
    got_l = {(r[0], r[1]): tuple(r[2:]) for r in stop_jobs.stop_lines(spark, tables_dir).collect()}
    got_p = {(r[0], r[1], r[2]): tuple(r[3:]) for r in stop_jobs.stop_properties(spark, tables_dir).collect()}
    got_c = {(r[0], r[1]): r[2] for r in stop_jobs.stop_children(spark, tables_dir).collect()}
    assert got_l == lines
    assert got_p == props
    assert got_c == kids


def test_presence(spark, tables_dir):
    log = _log(tables_dir)
    occ = [o for o in brute.stop_rows(log, ts0_only=True) if o["naptanId"] is not None]
    per = defaultdict(list)
    for o in occ:
        per[o["naptanId"]].append(o)
    latest_msg = {}
    for r in brute.distinct_messages([x for x in log if x["topic"].startswith("stops-")]):
        if r["timestampType"] != 0:
            continue
        sp = brute.as_list(brute.get(brute.doc_of(r["value"]), "stopPoints"))
        if sp is None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["topic"] not in latest_msg or k > latest_msg[r["topic"]][0]:
            latest_msg[r["topic"]] = (k, {brute.as_text(brute.get(s, "naptanId")) for s in sp})
    want = {}
    for nid, os_ in per.items():
        topics = {o["topic"] for o in os_}
        dropped = any(nid not in latest_msg[t][1] for t in topics if t in latest_msg)
        want[nid] = (naive(min(o["timestamp"] for o in os_)), naive(max(o["timestamp"] for o in os_)),
                     len(topics), len({(o["topic"], o["partition"], o["offset"]) for o in os_}), dropped)
    got = {r["naptanId"]: tuple(r[1:]) for r in stop_jobs.stop_presence(spark, tables_dir).collect()}
    assert got == want


def test_page_consistency(spark, tables_dir):
    want = {}
    for r in brute.distinct_messages([x for x in _log(tables_dir) if x["topic"].startswith("stops-")]):
        d = brute.doc_of(r["value"])
        sp = brute.as_list(brute.get(d, "stopPoints"))
        if sp is None:
            continue
        ids = [brute.as_text(brute.get(s, "naptanId")) for s in sp]
        nn = [i for i in ids if i is not None]
        tot = brute.as_text(d.get("total"))
        total = int(tot.strip()) if tot is not None and re.fullmatch(r"-?\d+", tot.strip()) else None
        dists = [x for x in (brute.decimal(brute.get(s, "distance")) for s in sp) if x is not None]
        want[(r["topic"], r["partition"], r["offset"])] = (
            len(sp), total, total == len(sp), len({i for i in nn if nn.count(i) > 1}),
            all(a <= b for a, b in zip(dists, dists[1:])), sum(i is None for i in ids))
    got = {(r["topic"], r["partition"], r["offset"]): tuple(r[3:])
           for r in stop_jobs.stop_page_consistency(spark, tables_dir).collect()}
    assert got == want


def test_groupings(spark, tables_dir):
    latest = brute.stop_latest(_log(tables_dir))
    modes = defaultdict(lambda: [0, 0])
    lines = defaultdict(lambda: [set(), set(), set()])
    pairs = defaultdict(int)
    for nid, s in latest.items():
        ms = sorted({m for m in (s["modes"] or []) if m is not None}) or [None]
        for m in ms:
            modes[(m, s["stopType"])][0] += 1
            modes[(m, s["stopType"])][1] += bool(s["status"])
        for l in s["line_ids"]:
            lines[l][0].add(nid)
            if s["stationNaptan"] is not None:
                lines[l][1].add(s["stationNaptan"])
            lines[l][2].update(m for m in (s["modes"] or []) if m is not None)
        ids = s["line_ids"]
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                pairs[(a, b)] += 1
    got_m = {(r["mode"], r["stopType"]): [r["stops"], r["open_stops"]]
             for r in stop_jobs.stop_mode_counts(spark, tables_dir).collect()}
    assert got_m == dict(modes)
    got_l = {r["line_id"]: (r["stops"], r["stations"], r["modes"])
             for r in stop_jobs.line_stop_counts(spark, tables_dir).collect()}
    assert got_l == {k: (len(v[0]), len(v[1]), sorted(v[2])) for k, v in lines.items()}
    got_p = {(r["line_a"], r["line_b"]): r["shared_stops"]
             for r in stop_jobs.line_shared_stops(spark, tables_dir).collect()}
    assert got_p == dict(pairs)


def test_severity_codes(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    best = None
    for r in brute.distinct_messages(_log(tables_dir)):
        if r["topic"] != "severity" or r["timestampType"] != 0:
            continue
        ok, v = brute.parse_json(brute.utf8(r["value"]))
        if ok and isinstance(v, list):
            k = (r["timestamp"], r["partition"], r["offset"])
            if best is None or k > best[0]:
                best = (k, v)
    want = {}
    for i, el in enumerate(best[1] if best else []):
        if not isinstance(el, dict):
            continue
        lvl = el.get("severityLevel")
        if isinstance(lvl, bool):
            lvl = None
        elif isinstance(lvl, int):
            pass
        elif isinstance(lvl, str) and re.fullmatch(r"[0-9]+", lvl.strip()):
            lvl = int(lvl.strip())
        else:
            lvl = None
        def s(x):
            return x if isinstance(x, str) else None
        want[i] = (s(el.get("modeName")), lvl, s(el.get("description")))
    got = {r["position"]: (r["modeName"], r["severityLevel"], r["description"])
           for r in topic_jobs.severity_codes(spark, tables_dir).collect()}
    assert want and got == want


def test_schema_drift(spark, tables_dir):
    want = defaultdict(set)
    for r in brute.distinct_messages(_log(tables_dir)):
        ok, v = brute.parse_json(brute.utf8(r["value"]))
        if not ok:
            continue
        kind = r["topic"].split("-", 1)[0]
        stack = [("", v)]
        while stack:
            path, node = stack.pop()
            t = ("null" if node is None else "boolean" if isinstance(node, bool) else
                 "number" if isinstance(node, (int, float)) else "string" if isinstance(node, str)
                 else "array" if isinstance(node, list) else "object")
            want[(kind, path, t)].add((r["topic"], r["partition"], r["offset"]))
            if isinstance(node, dict):
                stack.extend((f"{path}.{k}" if path else k, x) for k, x in node.items())
            elif isinstance(node, list):
                stack.extend((f"{path}[]", x) for x in node)
    got = {(r["kind"], r["path"], r["json_type"]): r["messages"]
           for r in topic_jobs.schema_drift_report(spark, tables_dir).collect()}
    assert got == {k: len(v) for k, v in want.items()}
