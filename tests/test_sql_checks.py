"""Spark jobs against expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from feedframe.operators import fetches, topics
from feedframe.plans import fetch_jobs, topic_jobs

CASES = [
    (fetch_jobs.fetch_outcomes, fetches.FETCH_OUTCOMES_SQL),
    (fetch_jobs.retry_effectiveness, fetches.RETRY_EFFECTIVENESS_SQL),
    (fetch_jobs.poll_start_lag, fetches.POLL_START_LAG_SQL),
    (fetch_jobs.rate_limit_windows, fetches.RATE_LIMIT_WINDOWS_SQL),
    (topic_jobs.topic_partition_stats, topics.TOPIC_PARTITION_STATS_SQL),
    (topic_jobs.topic_offset_gaps, topics.TOPIC_OFFSET_GAPS_SQL),
    (topic_jobs.topic_hourly_volume, topics.TOPIC_HOURLY_VOLUME_SQL),
    (topic_jobs.topic_compaction, topics.TOPIC_COMPACTION_SQL),
    (topic_jobs.topic_scan, topics.TOPIC_SCAN_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def run_sql(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("feeds", "fetch_log", "topic_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, tables_dir).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in run_sql(tables_dir, sql)), key=repr)
    assert len(got) == len(want)
    assert got == want
