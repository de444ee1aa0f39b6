"""Stop reports against plain-Python versions built on the same latest state."""

from __future__ import annotations

from collections import defaultdict

from feedframe.plans import stop_jobs
from tests import brute
from tests.conftest import naive


def _latest(tables_dir):
    return brute.stop_latest(brute.load(tables_dir, "topic_log"))


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}, groups


def test_line_network_components(spark, tables_dir):
    latest = _latest(tables_dir)
    by_line = defaultdict(list)
    for nid, s in latest.items():
        for l in s["line_ids"]:
            by_line[l].append(nid)
    edges = [(ids[0], x) for ids in by_line.values() for x in ids[1:]]
    comp, groups = _union_find(list(latest), edges)
    got = {r["naptanId"]: r for r in stop_jobs.line_network_components(spark, tables_dir).collect()}
    assert got.keys() == latest.keys()
    for nid, c in comp.items():
        members = [n for n in latest if comp[n] == c]
        lines = {l for n in members for l in latest[n]["line_ids"]}
        assert (got[nid]["component"], got[nid]["component_size"], got[nid]["component_lines"]) == \
            (c, len(members), len(lines))


def test_spatial_clusters_and_neighbours(spark, tables_dir):
    latest = {k: v for k, v in _latest(tables_dir).items()
              if v["lat"] is not None and v["lon"] is not None}
    ids = sorted(latest)
    dist = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            d = brute.haversine(latest[a]["lat"], latest[a]["lon"], latest[b]["lat"], latest[b]["lon"])
            dist[(a, b)] = dist[(b, a)] = d
    comp, _ = _union_find(ids, [(a, b) for (a, b), d in dist.items() if d <= 60 and a < b])
    got = {r["naptanId"]: r for r in stop_jobs.stop_spatial_clusters(spark, tables_dir).collect()}
    assert {k: r["cluster"] for k, r in got.items()} == comp
    nn = {r["naptanId"]: r for r in stop_jobs.stop_nearest_neighbour(spark, tables_dir).collect()}
    for a in ids:
        others = [(dist[(a, b)], b) for b in ids if b != a]
        if not others:
            assert a not in nn
            continue
        d, b = min(others)
        assert nn[a]["neighbour"] == b and abs(nn[a]["distance_m"] - d) < 1e-6
        assert nn[a]["within_50m"] == sum(1 for x, _ in others if x <= 50)


def test_topic_overlap(spark, tables_dir):
    sets = defaultdict(set)
    for o in brute.stop_rows(brute.load(tables_dir, "topic_log")):
        if o["naptanId"] is not None:
            sets[o["topic"]].add(o["naptanId"])
    want = {}
    topics = sorted(sets)
    for i, a in enumerate(topics):
        for b in topics[i + 1:]:
            n = len(sets[a] & sets[b])
            if n:
                want[(a, b)] = (n, n / len(sets[a] | sets[b]))
    got = {(r["topic_a"], r["topic_b"]): (r["shared"], r["jaccard"])
           for r in stop_jobs.stop_topic_overlap(spark, tables_dir).collect()}
    assert got == want


def test_name_variants(spark, tables_dir):
    names = defaultdict(set)
    for o in brute.stop_rows(brute.load(tables_dir, "topic_log")):
        if o["naptanId"] is not None and o["commonName"] is not None:
            names[o["naptanId"]].add(o["commonName"])
    want = {k: (len(v), len({brute.normal_form(x) for x in v}), sorted(v))
            for k, v in names.items() if len(v) >= 2}
    got = {r["naptanId"]: (r["raw_names"], r["normal_names"], r["names"])
           for r in stop_jobs.stop_name_variants(spark, tables_dir).collect()}
    assert got == want


def test_status_changes(spark, tables_dir):
    occ = defaultdict(list)
    for o in brute.stop_rows(brute.load(tables_dir, "topic_log"), ts0_only=True):
        if o["naptanId"] is not None and o["status"] is not None:
            occ[o["naptanId"]].append(((o["timestamp"], o["topic"], o["partition"], o["offset"],
                                        o["position"]), o["status"]))
    want = {}
    for nid, xs in occ.items():
        xs.sort()
        flips = [xs[i][0][0] for i in range(1, len(xs)) if xs[i][1] != xs[i - 1][1]]
        want[nid] = (len(flips), xs[-1][1], naive(flips[-1]) if flips else None,
                     sum(1 for _, s in xs if not s) / len(xs))
    got = {r["naptanId"]: (r["changes"], r["last_status"], r["last_change"], r["closed_share"])
           for r in stop_jobs.stop_status_changes(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3] and abs(got[k][3] - want[k][3]) < 1e-9, k


def test_history_versions(spark, tables_dir):
    occ = defaultdict(list)
    for o in brute.stop_rows(brute.load(tables_dir, "topic_log"), ts0_only=True):
        if o["naptanId"] is None:
            continue
        attrs = (o["commonName"], o["indicator"], o["stopType"], o["stationNaptan"], o["status"],
                 tuple(sorted({x for x in (o["line_ids"] or []) if x is not None})))
        occ[o["naptanId"]].append(((o["timestamp"], o["topic"], o["partition"], o["offset"],
                                    o["position"]), attrs))
    want = {}
    for nid, xs in occ.items():
        xs.sort()
        versions = []
        for key, attrs in xs:
            if not versions or versions[-1][1] != attrs:
                versions.append([key[0], attrs, 0])
            versions[-1][2] += 1
        for i, (start, attrs, n) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want[(nid, i + 1)] = (naive(start), naive(end), n, attrs)
    got = {}
    for r in stop_jobs.stop_history(spark, tables_dir).collect():
        attrs = (r["commonName"], r["indicator"], r["stopType"], r["stationNaptan"], r["status"],
                 tuple(r["line_ids"]))
        got[(r["naptanId"], r["version"])] = (r["valid_from"], r["valid_to"], r["occurrences"], attrs)
    assert got == want


def test_line_changes(spark, tables_dir):
    occ = defaultdict(list)
    for o in brute.stop_rows(brute.load(tables_dir, "topic_log"), ts0_only=True):
        if o["naptanId"] is None:
            continue
        ids = sorted({x for x in (o["line_ids"] or []) if x is not None})
        occ[o["naptanId"]].append(((o["timestamp"], o["topic"], o["partition"], o["offset"],
                                    o["position"]), ids))
    want = {}
    for nid, xs in occ.items():
        xs.sort()
        for (k0, a), (k1, b) in zip(xs, xs[1:]):
            if a != b:
                want[(nid, naive(k1[0]), k1[1], k1[2], k1[3])] = (
                    [x for x in b if x not in a], [x for x in a if x not in b])
    got = {(r["naptanId"], r["timestamp"], r["topic"], r["partition"], r["offset"]):
           (r["added"], r["removed"]) for r in stop_jobs.stop_line_changes(spark, tables_dir).collect()}
    assert got == want
