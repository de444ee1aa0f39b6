"""Plain-Python versions of the jobs, written straight from their definitions.

They read whole tables into memory and loop over rows, so they only suit the small
test tables; the tests compare the Spark jobs with them row for row.
"""

from __future__ import annotations

import json
import math
import re
import statistics
import unicodedata
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq

WS = " \t\n\r"


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def distinct_messages(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _reject_constant(c):
    raise ValueError(c)


def parse_json(text):
    """(ok, value) for text that is exactly one JSON value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except Exception:
        return False, None


def utf8(value: bytes | None):
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def doc_of(value):
    """The parsed document of a payload when it is a JSON object, else None."""
    ok, v = parse_json(utf8(value))
    return v if ok and isinstance(v, dict) else None


def as_text(v):
    """A string field as Spark reads it: strings as-is, other JSON values as compact text."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_float32(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(np.float32(v))


def as_double(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def as_bool(v):
    return v if isinstance(v, bool) else None


def as_list(v):
    return v if isinstance(v, list) else None


def get(d, k):
    return d.get(k) if isinstance(d, dict) else None


# ---- stops -------------------------------------------------------------------

def stop_listing(log):
    out = {}
    for r in distinct_messages([x for x in log if x["topic"].startswith("stops-")]):
        d = doc_of(r["value"])
        sp = as_list(get(d, "stopPoints"))
        key = (r["topic"], r["partition"], r["offset"])
        if sp is None:
            out[key] = (None, None, None)
        else:
            out[key] = tuple([as_text(get(s, f)) for s in sp] for f in ("$type", "naptanId", "indicator"))
    return out


DECIMAL = re.compile(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$")


def decimal(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v)
    return None


def stop_rows(log, ts0_only=False):
    out = []
    for r in distinct_messages([x for x in log if x["topic"].startswith("stops-")]):
        if ts0_only and r["timestampType"] != 0:
            continue
        sp = as_list(get(doc_of(r["value"]), "stopPoints"))
        for i, s in enumerate(sp or []):
            if s is None:
                continue
            if not isinstance(s, dict):
                s = {}
            lines = as_list(s.get("lines"))
            out.append({
                "topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                "timestamp": r["timestamp"], "position": i,
                **{f: as_text(s.get(f)) for f in ("naptanId", "indicator", "stopLetter", "icsCode",
                                                  "stopType", "stationNaptan", "commonName",
                                                  "placeType")},
                "status": as_bool(s.get("status")), "distance": decimal(s.get("distance")),
                "lat": as_double(s.get("lat")), "lon": as_double(s.get("lon")),
                "modes": None if as_list(s.get("modes")) is None else [as_text(m) for m in s["modes"]],
                "line_ids": None if lines is None else [as_text(get(l, "id")) for l in lines],
                "_stop": s,
            })
    return out


def stop_latest(log):
    best = {}
    for o in stop_rows(log, ts0_only=True):
        if o["naptanId"] is None:
            continue
        k = (o["timestamp"], o["topic"], o["partition"], o["offset"], o["position"])
        cur = best.get(o["naptanId"])
        if cur is None or k > cur[0]:
            best[o["naptanId"]] = (k, o)
    out = {}
    for nid, (_, o) in best.items():
        out[nid] = {**{f: o[f] for f in ("commonName", "indicator", "stopLetter", "stopType",
                                         "stationNaptan", "status", "lat", "lon", "modes")},
                    "line_ids": sorted({x for x in (o["line_ids"] or []) if x is not None}),
                    "last_seen": o["timestamp"], "topic": o["topic"], "_stop": o["_stop"]}
    return out


# ---- crowding ----------------------------------------------------------------

DAYS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]


def day_curves(log):
    out = {}
    for r in distinct_messages([x for x in log if x["topic"].startswith("crowding-")]):
        days = as_list(get(doc_of(r["value"]), "daysOfWeek"))
        for i, d in enumerate(days or []):
            bands = as_list(get(d, "timeBands"))
            out[(r["topic"], r["partition"], r["offset"], i)] = (
                as_text(get(d, "dayOfWeek")),
                None if bands is None else [as_text(get(b, "timeBand")) for b in bands],
                None if bands is None else [as_float32(get(b, "percentageOfBaseLine")) for b in bands])
    return out


def _strip(s):
    return re.sub(r"^\s+|\s+$", "", s)


def profile(doc):
    """[(day, timeBand, level, am, pm)] with the first-occurrence rules."""
    out, seen_days = [], set()
    for d in as_list(get(doc, "daysOfWeek")) or []:
        name = as_text(get(d, "dayOfWeek"))
        if name is None:
            continue
        day = _strip(name).upper()
        if day not in DAYS or day in seen_days:
            continue
        seen_days.add(day)
        seen = set()
        for b in as_list(get(d, "timeBands")) or []:
            label = as_text(get(b, "timeBand"))
            if label is None or label in seen:
                continue
            seen.add(label)
            out.append((day, label, as_float32(get(b, "percentageOfBaseLine")),
                        as_text(get(d, "amPeakTimeBand")), as_text(get(d, "pmPeakTimeBand"))))
    return out


def crowding_candidates(log):
    out = []
    for r in distinct_messages([x for x in log if x["topic"].startswith("crowding-")]):
        if r["timestampType"] != 0:
            continue
        d = doc_of(r["value"])
        if d is not None and isinstance(d.get("daysOfWeek"), list):
            out.append((r, d))
    return out


def latest_profile(log):
    best = {}
    for r, d in crowding_candidates(log):
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["topic"] not in best or k > best[r["topic"]][0]:
            best[r["topic"]] = (k, r, d)
    out = {}
    for topic, (_, r, d) in best.items():
        for day, band, level, am, pm in profile(d):
            out[(topic, day, band)] = (as_text(d.get("naptan")), level)
    return out


def profile_changes(log, first_changes=True):
    per_topic = defaultdict(list)
    for r, d in crowding_candidates(log):
        per_topic[r["topic"]].append((r["timestamp"], r["partition"], r["offset"],
                                      {(a, b): c for a, b, c, _, _ in profile(d)}))
    out = {}
    for topic, msgs in per_topic.items():
        msgs.sort(key=lambda m: m[:3])
        prev = None
        for ts, p, o, prof in msgs:
            if prev is None:
                if first_changes:
                    out[(topic, p, o)] = (len(prof), None)
            elif prof != prev:
                keys = set(prof) | set(prev)
                changed = sum(1 for k in keys if (k in prof) != (k in prev) or prof.get(k) != prev.get(k))
                shifts = [abs(prof[k] - prev[k]) for k in keys
                          if prof.get(k) is not None and prev.get(k) is not None]
                out[(topic, p, o)] = (changed, max(shifts) if shifts else None)
            prev = prof
    return out


# ---- topic log ---------------------------------------------------------------

def partition_stats(log):
    groups = defaultdict(list)
    for r in log:
        groups[(r["topic"], r["partition"])].append(r)
    out = {}
    for k, rows in groups.items():
        d = distinct_messages(rows)
        ts0 = [r["timestamp"] for r in d if r["timestampType"] == 0]
        out[k] = (len(d), len(rows) - len(d), min(r["offset"] for r in d),
                  max(r["offset"] for r in d), min(ts0) if ts0 else None,
                  max(ts0) if ts0 else None, sum(len(r["value"] or b"") for r in d),
                  sum(r["value"] is None for r in d), sum(r["key"] is not None for r in d))
    return out


def offset_gaps(log):
    offs = defaultdict(set)
    for r in log:
        offs[(r["topic"], r["partition"])].add(r["offset"])
    out = {}
    for (t, p), s in offs.items():
        o = sorted(s)
        for a, b in zip(o, o[1:]):
            if b - a > 1:
                out[(t, p, a)] = (b, b - a - 1)
    return out


def late_messages(log):
    groups = defaultdict(list)
    for r in distinct_messages(log):
        if r["timestampType"] == 0:
            groups[(r["topic"], r["partition"])].append(r)
    out = {}
    for (t, p), rows in groups.items():
        rows.sort(key=lambda r: r["offset"])
        prior = None
        for r in rows:
            if prior is not None:
                late = (prior - r["timestamp"]).total_seconds()
                if late > 60:
                    out[(t, p, r["offset"])] = (prior, late)
            prior = r["timestamp"] if prior is None else max(prior, r["timestamp"])
    return out


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def hourly_volume(log):
    g = defaultdict(list)
    for r in distinct_messages(log):
        if r["timestampType"] != -1:
            g[(r["topic"], _hour(r["timestamp"]))].append(r["value"])
    return {k: (len(v), sum(len(x or b"") for x in v), len({x for x in v if x is not None}),
                max((len(x) for x in v if x is not None), default=None)) for k, v in g.items()}


def semantic_key(value):
    ok, v = parse_json(utf8(value))
    if value is None:
        return ("null",)
    if ok:
        return ("json", json.dumps(_norm_numbers(v), sort_keys=True, ensure_ascii=False))
    return ("bytes", value)


def _norm_numbers(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return int(f) if f.is_integer() else f
    if isinstance(v, list):
        return [_norm_numbers(x) for x in v]
    return {k: _norm_numbers(x) for k, x in v.items()}


def changed_snapshots(log):
    g = defaultdict(list)
    for r in distinct_messages(log):
        if r["timestampType"] != -1:
            g[r["topic"]].append(r)
    out = {}
    for t, rows in g.items():
        rows.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        head, prev = None, None
        for r in rows:
            k = semantic_key(r["value"])
            if prev is None or k != prev:
                head = (t, r["partition"], r["offset"])
                out[head] = 1
            else:
                out[head] += 1
            prev = k
    return out


def payload_class(value):
    if value is None:
        return "null"
    text = utf8(value)
    if len(value) == 0 or (text is not None and text.strip(" \t\n\r\x0b\x0c") == ""):
        return "empty"
    if text is None:
        return "not_utf8"
    ok, v = parse_json(text)
    if not ok:
        return "not_json"
    if isinstance(v, dict):
        return "error" if ("httpStatusCode" in v or "statusCode" in v) else "object"
    return "array" if isinstance(v, list) else "scalar"


def payload_quality(log):
    g = defaultdict(list)
    for r in distinct_messages(log):
        g[(r["topic"], payload_class(r["value"]))].append((r["partition"], r["offset"]))
    return {k: (len(v), *min(v)) for k, v in g.items()}


def latest_snapshot(log):
    best = {}
    for r in distinct_messages(log):
        if r["timestampType"] != 0:
            continue
        text = utf8(r["value"])
        ok, v = parse_json(text)
        if not ok:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["topic"] not in best or k > best[r["topic"]][0]:
            best[r["topic"]] = (k, r, text, isinstance(v, dict) and ("httpStatusCode" in v or "statusCode" in v))
    return {t: (r["partition"], r["offset"], text, err) for t, (_, r, text, err) in best.items()}


def compaction(log):
    best = {}
    for r in distinct_messages(log):
        if r["key"] is None:
            continue
        k = (r["topic"], r["partition"], r["key"])
        if k not in best or r["offset"] > best[k]["offset"]:
            best[k] = r
    return {k: (r["offset"], r["value"]) for k, r in best.items() if r["value"] is not None}


def retention(log, days=3):
    d = [r for r in distinct_messages(log) if r["timestampType"] == 0]
    latest = {}
    for r in d:
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["topic"] not in latest or k > latest[r["topic"]]:
            latest[r["topic"]] = k
    out = set()
    for r in d:
        lt = latest[r["topic"]]
        if r["timestamp"] >= lt[0] - timedelta(days=days) or (r["partition"], r["offset"]) == lt[1:]:
            out.add((r["topic"], r["partition"], r["offset"]))
    return out


def duplicate_report(log):
    rows = defaultdict(int)
    for r in log:
        rows[r["topic"]] += 1
    d = distinct_messages(log)
    by_topic = defaultdict(list)
    for r in d:
        by_topic[r["topic"]].append(r)
    out = {}
    for t, ms in by_topic.items():
        counts = defaultdict(int)
        for r in ms:
            if r["value"] is not None:
                counts[r["value"]] += 1
        repeated = sum(1 for r in ms if r["value"] is not None and counts[r["value"]] > 1)
        ts0 = sorted([r for r in ms if r["timestampType"] == 0 and r["value"] is not None],
                     key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        resent = 0
        for i, r in enumerate(ts0):
            for e in ts0[:i]:
                if e["value"] == r["value"] and (r["timestamp"] - e["timestamp"]).total_seconds() <= 1:
                    resent += 1
                    break
        out[t] = (rows[t], len(ms), rows[t] - len(ms), resent, repeated)
    return out


# ---- fetch log ---------------------------------------------------------------

def fetch_class(r):
    body, status = r["body"], r["status_code"]
    if r["error"] is not None or status is None:
        return "transport"
    if body is None or body.strip(" \t\n\r\x0b\x0c") == "":
        return "empty"
    ok, _ = parse_json(body)
    if ok:
        return "json_ok" if 200 <= status <= 299 else "json_error"
    first = body.lstrip(" \t\n\r\x0b\x0c")[:1]
    if first == "<":
        return "markup"
    if first in ("{", "["):
        return "broken_json"
    return "other"


def distinct_fetches(rows):
    seen, out = set(), []
    for r in rows:
        if r["fetch_id"] not in seen:
            seen.add(r["fetch_id"])
            out.append(r)
    return out


def normal_form(name):
    return " ".join(unicodedata.normalize("NFKC", name).split()).casefold()


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(a)))


def median(xs):
    return statistics.median(xs)



