"""Topic-log jobs against plain-Python versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from feedframe.operators import topics
from feedframe.plans import topic_jobs
from feedframe.schemas import ENVELOPE
from tests import brute
from tests.conftest import naive


def _log(tables_dir):
    return brute.load(tables_dir, "topic_log")


def test_late_messages(spark, tables_dir):
    want = {k: (naive(p), s) for k, (p, s) in brute.late_messages(_log(tables_dir)).items()}
    got = {(r["topic"], r["partition"], r["offset"]): (r["prior_max"], r["lateness_s"])
           for r in topic_jobs.late_messages(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-6


def test_changed_snapshots(spark, tables_dir):
    want = brute.changed_snapshots(_log(tables_dir))
    got = {(r["topic"], r["partition"], r["offset"]): r["run_length"]
           for r in topic_jobs.changed_snapshots(spark, tables_dir).collect()}
    assert got == want


def test_payload_quality(spark, tables_dir):
    want = brute.payload_quality(_log(tables_dir))
    got = {(r["topic"], r["class"]): (r["messages"], r["first_offset_partition"], r["first_offset"])
           for r in topic_jobs.payload_quality(spark, tables_dir).collect()}
    assert got == want


def test_latest_snapshot(spark, tables_dir):
    want = brute.latest_snapshot(_log(tables_dir))
    got = {r["topic"]: (r["partition"], r["offset"], r["payload"], r["is_error"])
           for r in topic_jobs.latest_snapshot(spark, tables_dir).collect()}
    assert got == want


def test_retention_purge(spark, tables_dir):
    want = brute.retention(_log(tables_dir))
    got = {(r["topic"], r["partition"], r["offset"])
           for r in topic_jobs.topic_retention_purge(spark, tables_dir).collect()}
    assert got == want


def test_duplicate_report(spark, tables_dir):
    want = brute.duplicate_report(_log(tables_dir))
    got = {r["topic"]: tuple(r[1:]) for r in topic_jobs.duplicate_report(spark, tables_dir).collect()}
    assert got == want


def test_preview(spark, tables_dir):
    rows = topic_jobs.topic_preview(spark, tables_dir, n=3).collect()
    log = brute.distinct_messages(_log(tables_dir))
    by_topic = {}
    for r in log:
        by_topic.setdefault(r["topic"], []).append(r)
    want = {}
    for t, ms in by_topic.items():
        ms.sort(key=lambda r: (r["partition"], r["offset"]))
        for i, r in enumerate(ms[:3]):
            v = r["value"]
            want[(t, i + 1)] = (r["partition"], r["offset"],
                                None if v is None else v.decode("utf-8", errors="replace")[:20],
                                None if v is None else len(v))
    got = {(r["topic"], r["rank"]): (r["partition"], r["offset"], r["preview"], r["value_bytes"])
           for r in rows}
    assert got == want


def test_export_is_idempotent(spark, tables_dir, tmp_path):
    out = str(tmp_path / "export")
    first = topic_jobs.topic_log_export(spark, tables_dir, output=out).count()
    again = topic_jobs.topic_log_export(spark, tables_dir, output=out)
    keys = again.select("topic", "partition", "offset")
    assert again.count() == first == keys.distinct().count()
    assert first == len(brute.distinct_messages(_log(tables_dir)))


def test_export_spreads_a_busy_day_by_its_size(spark):
    at = datetime(2024, 5, 1, 10)
    rows = spark.createDataFrame([("stops-a", 0, i % 200, at, 0, None, b"x" * 1000) for i in range(400)], ENVELOPE)
    got = topics.export_rows(rows, task_bytes=5_000).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in got.groupBy("task").count().collect()]
    assert sum(sizes) == 200
    assert len(sizes) > 20 and max(sizes) < 30


def test_payload_sizes_daily(spark, tables_dir):
    import math
    from collections import defaultdict
    groups = defaultdict(list)
    for r in brute.distinct_messages(_log(tables_dir)):
        if r["timestampType"] == 0:
            groups[(r["topic"], naive(r["timestamp"]).date())].append(
                None if r["value"] is None else len(r["value"]))
    got = {(r["topic"], r["day"]): r for r in topic_jobs.topic_payload_sizes_daily(spark, tables_dir).collect()}
    assert got.keys() == groups.keys()
    for k, sizes in groups.items():
        r = got[k]
        xs = [x for x in sizes if x is not None]
        assert r["messages"] == len(sizes)
        assert r["max_bytes"] == (max(xs) if xs else None)
        n = len(xs)
        for q, v in ((0.5, r["p50_bytes"]), (0.95, r["p95_bytes"])):
            if not xs:
                assert v is None
                continue
            assert sum(x < v for x in xs) <= math.ceil((q + 0.01) * n)
            assert sum(x <= v for x in xs) >= math.floor((q - 0.01) * n)
