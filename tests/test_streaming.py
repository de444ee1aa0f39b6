"""Streaming jobs: split the input into several files, stop after part of them,
restart, and compare the final stored result with the batch job."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedframe.plans import crowding_jobs, fetch_jobs, ingest_jobs, stop_jobs, stream_jobs
from feedframe.operators import crowding, crowding_stats
from feedframe.sources import tables

LOG = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                 ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
                 ("key", pa.binary()), ("value", pa.binary())])


def _split_tables(src: str, dst: str, parts: int = 3, present: int | None = None) -> None:
    """Write each table of ``src`` as a folder of ``parts`` files in row order, keeping
    only the first ``present`` files when given."""
    os.makedirs(dst, exist_ok=True)
    for name in ("feeds", "fetch_log", "topic_log"):
        t = pq.read_table(f"{src}/{name}.parquet")
        folder = f"{dst}/{name}.parquet"
        os.makedirs(folder, exist_ok=True)
        step = -(-t.num_rows // parts)
        for i in range(parts if present is None else present):
            path = f"{folder}/part-{i:03d}.parquet"
            if not os.path.exists(path):
                pq.write_table(t.slice(i * step, step), path)
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


CASES = [
    ("stop_listing_stream", stop_jobs.stop_listing, None),
    ("crowding_day_curves_stream", crowding_jobs.crowding_day_curves, None),
    ("topic_dedup_stream", None, None),
    ("feed_ingest_stream", ingest_jobs.feed_ingest, None),
    ("stop_latest_stream", stop_jobs.stop_latest, None),
    ("feed_health_stream", fetch_jobs.feed_health_hourly, None),
]


@pytest.mark.parametrize("name,batch,_", CASES, ids=[c[0] for c in CASES])
def test_stream_restart_equals_batch(spark, data_root, tmp_path, name, batch, _):
    src = os.path.join(data_root, "odd")
    data = str(tmp_path / "tables")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    job = getattr(stream_jobs, name)
    _split_tables(src, data, present=2)
    job(spark, data, output=out, checkpoint=ck, files_per_trigger=1)
    _split_tables(src, data)
    job(spark, data, output=out, checkpoint=ck, files_per_trigger=1)
    final = job(spark, data, output=out, checkpoint=ck, files_per_trigger=1)
    if batch is None:
        want = tables.topic_log(spark, src).dropDuplicates(["topic", "partition", "offset"])
    else:
        want = batch(spark, src)
    cols = [c for c in want.columns]
    assert _rows(final, cols) == _rows(want, cols)


def test_alert_stream_equals_batch_changes(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.01")
    data = str(tmp_path / "tables")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _split_tables(src, data, present=1)
    stream_jobs.crowding_change_alerts_stream(spark, data, output=out, checkpoint=ck,
                                              files_per_trigger=1)
    _split_tables(src, data)
    final = stream_jobs.crowding_change_alerts_stream(spark, data, output=out, checkpoint=ck,
                                                      files_per_trigger=1)
    want = crowding_stats.profile_changes(tables.crowding_messages(spark, src),
                                          first_changes=False)
    cols = ["topic", "partition", "offset", "changed_bands"]
    assert _rows(final, cols) == _rows(want, cols)


def test_alerts_store_each_profile_once(spark, tmp_path):
    """Made-up profiles: repeated, replayed, late, without days, and one that comes back."""
    folder = tmp_path / "tables" / "topic_log.parquet"
    folder.mkdir(parents=True)

    def doc(**levels):
        bands = [{"timeBand": b, "percentageOfBaseLine": x} for b, x in levels.items()]
        return json.dumps({"daysOfWeek": [{"dayOfWeek": "MON", "timeBands": bands}] if bands else []})

    def run(i, *messages):
        rows = [{"topic": "crowding-x", "partition": 0, "offset": offset,
                 "timestamp": dt.datetime(2026, 3, 2, 8, minute, tzinfo=dt.timezone.utc),
                 "timestampType": 0, "key": None, "value": value and value.encode()}
                for offset, minute, value in messages]
        path = folder / f"part-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, LOG), str(path))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        out = stream_jobs.crowding_change_alerts_stream(
            spark, str(tmp_path / "tables"), output=str(tmp_path / "out"),
            checkpoint=str(tmp_path / "ck"), files_per_trigger=1)
        return sorted((r.offset, r.changed_bands, r.max_shift) for r in out.collect())

    first, second = doc(a=1, b=2), doc(a=1, b=3)
    assert run(0, (0, 0, first), (1, 10, first), (2, 20, second), (2, 20, second),
               (3, 25, None), (4, 26, "<html>")) == [(2, 1, 1.0)]
    assert run(1, (0, 0, first), (5, 5, doc(a=5)), (6, 30, doc()), (7, 40, first)) == [
        (1, 2, 4.0), (2, 1, 1.0), (5, 2, 4.0), (6, 2, None), (7, 2, None)]
    assert spark.read.parquet(str(tmp_path / "out/distinct_profiles/data")).count() == 4


def test_alerts_go_on_from_whole_profiles(spark, tmp_path):
    """An output folder whose history has whole profiles; the messages are made up."""
    def message(offset, level):
        value = json.dumps({"daysOfWeek": [{"dayOfWeek": "MON", "timeBands": [
            {"timeBand": "a", "percentageOfBaseLine": level}]}]})
        return {"topic": "crowding-x", "partition": 0, "offset": offset,
                "timestamp": dt.datetime(2026, 3, 2, 8, offset, tzinfo=dt.timezone.utc),
                "timestampType": 0, "key": None, "value": value.encode()}

    pq.write_table(pa.Table.from_pylist([message(0, 1), message(1, 1)], LOG), str(tmp_path / "before.parquet"))
    before = crowding.message_profiles(spark.read.parquet(str(tmp_path / "before.parquet")))
    before.selectExpr("*", "topic AS part").write.partitionBy("part").parquet(str(tmp_path / "out/profiles/data"))
    (tmp_path / "tables").mkdir()
    pq.write_table(pa.Table.from_pylist([message(2, 3)], LOG), str(tmp_path / "tables/topic_log.parquet"))
    out = stream_jobs.crowding_change_alerts_stream(
        spark, str(tmp_path / "tables"), output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    assert [(r.offset, r.changed_bands, r.max_shift) for r in out.collect()] == [(2, 1, 2.0)]


def test_volume_stream_drops_late_messages_and_replays(spark, tmp_path):
    folder = tmp_path / "tables" / "topic_log.parquet"
    folder.mkdir(parents=True)
    t0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)

    def write(i, rows):
        path = folder / f"part-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, LOG), str(path))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    def msg(offset, minutes):
        return {"topic": "stops-a", "partition": 0, "offset": offset,
                "timestamp": t0 + dt.timedelta(minutes=minutes), "timestampType": 0,
                "key": None, "value": b"{}"}

    # Second file: a replay of offset 1, one message on time, one two hours late and a
    # newer one.
    write(0, [msg(0, 0), msg(1, 5), msg(2, 45)])
    write(1, [msg(1, 5), msg(3, 50), msg(4, -120), msg(5, 80)])
    out = stream_jobs.topic_volume_stream(spark, str(tmp_path / "tables"),
                                          output=str(tmp_path / "out"),
                                          checkpoint=str(tmp_path / "ck"), files_per_trigger=1)
    got = {r["window_start"]: r["messages"] for r in out.collect()}
    assert got == {dt.datetime(2026, 3, 2, 8, 0): 2, dt.datetime(2026, 3, 2, 8, 40): 1,
                   dt.datetime(2026, 3, 2, 8, 50): 1, dt.datetime(2026, 3, 2, 9, 20): 1}
