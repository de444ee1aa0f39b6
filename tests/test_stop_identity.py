import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from feedframe.operators.stop_identity import fetched_stops, id_changes, version_at
from feedframe.plans import stop_jobs
from tests import brute

START = datetime(2026, 3, 2)


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_version_at_equals_a_direct_search(spark):
    rng = random.Random(9)
    versions = {s: sorted(rng.choices(range(0, 600, 10), k=rng.randint(1, 9))) for s in "abcd"}
    history = [(s, v + 1, at(m)) for s, own in versions.items() for v, m in enumerate(own)]
    moments = [(i, rng.choice("abcde"), at(rng.randrange(0, 700, 5))) for i in range(400)]
    found = version_at(spark.createDataFrame(history, "naptanId string, version int, valid_from timestamp"),
                       spark.createDataFrame(moments, "i int, naptanId string, t timestamp"), "t").collect()
    want = {i: max((v for s, v, start in history if s == stop and start <= t), default=None) for i, stop, t in moments}
    assert {r.i: r.version for r in found} == want and len(found) == 400


def test_state_at_fetch_of_the_log(spark, tables_dir):
    found = stop_jobs.stop_state_at_fetch(spark, tables_dir).collect()
    history = {}
    for r in stop_jobs.stop_history(spark, tables_dir).collect():
        history.setdefault(r.naptanId, []).append(r)
    fetched = {(r.fetch_id, r.naptanId): r for r in fetched_stops(spark.read.parquet(f"{tables_dir}/fetch_log.parquet")).collect()}
    want = {(f["fetch_id"], s["naptanId"]) for f in brute.load(tables_dir, "fetch_log") if f["topic"].startswith("stops-")
            and f["error"] is None and 200 <= (f["status_code"] or 0) < 300
            for s in ((brute.parse_json(f["body"])[1] or {}).get("stopPoints") or [] if isinstance(brute.parse_json(f["body"])[1], dict) else [])
            if isinstance(s, dict) and s.get("naptanId") is not None}
    assert len(found) == len(fetched) and set(fetched) == want and want
    for r in found:
        landed = max((h for h in history.get(r.naptanId, []) if h.valid_from <= r.fetched_at), key=lambda h: h.version, default=None)
        assert (r.version, r.valid_from) == ((landed.version, landed.valid_from) if landed else (None, None))
        assert r.in_step == (None if landed is None else all(landed[k] == v for k, v in fetched[r.fetch_id, r.naptanId].attrs.asDict().items()))


def seen(spark, rows):
    """Occurrences made up for the test: minute, id, name, metres north of a point."""
    table = spark.createDataFrame([(at(m), "stops-a", 0, i, 0, s, n, None if d is None else 48.0 + d / 111_194.9, 11.0) for i, (m, s, n, d) in enumerate(rows)],
                                  "timestamp timestamp, topic string, partition int, offset bigint, position int, naptanId string, commonName string, lat double, lon double")
    return table.withColumn("stop", F.struct("naptanId", "commonName", "lat", "lon"))


def test_id_changes(spark):
    rows = [(0, "a", "High  Street", 0), (5, "a", "High Street", 0), (6, "aR", "HIGH street", 10), (9, "aR", "x", 500),
            (7, "late", "High Street", 20),                                     # farther than aR
            (0, "b", "Market", 1000), (9, "b", "Market", 1000), (5, "bR", "Market", 1000),  # b goes on
            (0, "c", "Mill", 2000), (3, "cR", "Mill", 2049), (3, "cS", "Mill", 2060),
            (0, "d", "Dock", 3000), (3, "dR", "Deck", 3000), (0, "e", None, 4000), (3, "eR", None, 4000), (0, "f", "Ford", None), (3, "fR", "Ford", None),
            (0, "g2", "Gate", 5000), (0, "g1", "Gate", 5000), (3, "gR", "Gate", 5000), (3, "h", "Same", 6000), (3, "hR", "Same", 6000)]
    found = {(r.old_id, r.new_id): r for r in id_changes(seen(spark, rows)).collect()}
    assert set(found) == {("a", "aR"), ("c", "cR"), ("g1", "gR")}
    assert abs(found["a", "aR"].distance_m - 10) < 0.1 and (found["a", "aR"].last_seen, found["a", "aR"].first_seen) == (at(5), at(6))
    assert id_changes(seen(spark, rows).where("false")).count() == 0
