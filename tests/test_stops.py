"""Stop-page jobs against plain-Python versions and hand-written documents."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from feedframe.operators import stops
from feedframe.plans import stop_jobs
from tests import brute
from tests.conftest import naive


def _log(spark, payloads):
    rows = [("stops-x", 0, i, None if p is None else p.encode() if isinstance(p, str) else p)
            for i, p in enumerate(payloads)]
    return (spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
            .withColumn("timestamp", F.lit("2026-03-02 00:00:00").cast("timestamp"))
            .withColumn("timestampType", F.lit(0)).withColumn("key", F.lit(None).cast("binary")))


GOLDEN = {
    "$type": "Page", "centrePoint": [10.50, 20.25], "pageSize": 10, "total": 2, "page": 1,
    "stopPoints": [
        {"$type": "Stop", "naptanId": "SP1", "indicator": "Stop A", "stopLetter": "A",
         "modes": ["bus"], "icsCode": "100", "stopType": "Kerb", "stationNaptan": "ST1",
         "lines": [{"$type": "Line", "id": "L7", "name": "7"}],
         "status": True, "id": "SP1", "commonName": "Café Corner", "distance": 42.50,
         "children": [{"id": "SP1a"}], "lat": 10.5, "lon": 20.25},
        {"$type": "Stop", "naptanId": "SP2", "lines": [], "undeclared": 1}]}


def test_listing_golden_and_odd_payloads(spark):
    payloads = [json.dumps(GOLDEN), None, "", "{bad", "[1,2]", '{"stopPoints": []}',
                '{"stopPoints": {"a": 1}}', '{"stopPoints": [null, {"naptanId": 7}]}',
                b"\xff\xfe{}"]
    got = {r["offset"]: r for r in stops.stop_listing(_log(spark, payloads)).collect()}
    assert got[0]["stop_point_type"] == ["Stop", "Stop"]
    assert got[0]["stop_point_naptanId"] == ["SP1", "SP2"]
    assert got[0]["stop_point_indicator"] == ["Stop A", None]
    for i in (1, 2, 3, 4, 6, 8):
        assert got[i]["stop_point_type"] is None
    assert got[5]["stop_point_naptanId"] == []
    assert got[7]["stop_point_naptanId"] == [None, "7"]
    assert len(got) == len(payloads)


def test_rows_render_non_strings_as_json(spark):
    rows = stops.stop_rows(_log(spark, [json.dumps(GOLDEN)])).orderBy("position").collect()
    assert [r["naptanId"] for r in rows] == ["SP1", "SP2"]
    assert rows[0]["distance"] == 42.5 and rows[0]["line_ids"] == ["L7"]
    assert rows[1]["line_ids"] == [] and rows[1]["status"] is None


def test_listing_matches_brute(spark, tables_dir):
    log = brute.load(tables_dir, "topic_log")
    want = brute.stop_listing(log)
    got = {(r["topic"], r["partition"], r["offset"]):
           (r["stop_point_type"], r["stop_point_naptanId"], r["stop_point_indicator"])
           for r in stop_jobs.stop_listing(spark, tables_dir).collect()}
    assert got == want


def test_rows_match_brute(spark, tables_dir):
    log = brute.load(tables_dir, "topic_log")
    cols = ["naptanId", "indicator", "stopLetter", "icsCode", "stopType", "stationNaptan",
            "status", "commonName", "distance", "placeType", "lat", "lon", "modes", "line_ids"]
    want = {(o["topic"], o["partition"], o["offset"], o["position"]):
            tuple(o[c] for c in cols) + (naive(o["timestamp"]),) for o in brute.stop_rows(log)}
    got = {(r["topic"], r["partition"], r["offset"], r["position"]):
           tuple(r[c] for c in cols) + (r["timestamp"],)
           for r in stop_jobs.stop_rows(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [got[k] for k in bad[:3]], [want[k] for k in bad[:3]])


def test_latest_matches_brute(spark, tables_dir):
    log = brute.load(tables_dir, "topic_log")
    want = brute.stop_latest(log)
    got = {r["naptanId"]: r for r in stop_jobs.stop_latest(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for nid, w in want.items():
        g = got[nid]
        for c in ("commonName", "indicator", "stopLetter", "stopType", "stationNaptan", "status",
                  "lat", "lon", "modes", "line_ids", "topic"):
            assert g[c] == w[c], (nid, c, g[c], w[c])
        assert g["last_seen"] == naive(w["last_seen"])


@pytest.mark.parametrize("job", ["stop_lines", "stop_properties", "stop_children"])
def test_latest_state_tables_run(spark, tables_dir, job):
    df = getattr(stop_jobs, job)(spark, tables_dir)
    rows = df.collect()
    keys = [tuple(r[:2]) if job != "stop_properties" else tuple(r[:3]) for r in rows]
    assert len(keys) == len(set(keys))


def test_non_json_documents_give_null_arrays(spark):
    # Made-up payloads that Spark's lenient JSON reader would accept but are not JSON.
    payloads = ['{"stopPoints":[{"naptanId":"A","lat":NaN}]}', "{'stopPoints':[{'naptanId':'A'}]}",
                '{"stopPoints":[{"naptanId":"A"}]}', '{"stopPoints":[{"naptanId":"A"}]} trailing',
                ' {"stopPoints":[]} \n']
    got = {r["offset"]: r["stop_point_naptanId"]
           for r in stops.stop_listing(_log(spark, payloads)).collect()}
    assert got == {0: None, 1: None, 2: ["A"], 3: None, 4: []}
