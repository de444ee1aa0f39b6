import json
import time
from datetime import datetime, timezone

from feedframe.streaming.retries import Repeats, due_requests, poll_requests, run_until_done, stored_requests
from feedframe.streaming.runner import start_append, stream_folder
from tests.fake_service import answer

POLLS = "feed_id long, poll_id long, url string, due_at timestamp"
SERVICE = "tests.fake_service:answer"


def test_due_times_follow_from_each_other():
    repeats = Repeats(max_requests=4, pause_s=5)
    rows = list(due_requests("down", 0, 1_000_000, 10**12, answer, repeats))
    assert [r["request"] for r in rows] == [1, 2, 3, 4]
    assert [r["due_us"] for r in rows] == [1_000_000, 6_100_000, 16_200_000, 36_300_000] and rows[-1]["next_us"] is None
    assert [r["request"] for r in due_requests("ok-at-2", 0, 0, 10**12, answer, repeats)] == [1, 2]
    # Only what is due: the rest waits.
    early = list(due_requests("down", 0, 1_000_000, 7_000_000, answer, repeats))
    assert [r["request"] for r in early] == [1, 2] and early[-1]["next_us"] == 16_200_000


def test_repeats_wait_across_a_restart(spark, tmp_path):
    """Some polls are due now and some later; the stream is stopped while repeats are waiting."""
    now = time.time()
    polls = [(1, 1, "ok-at-1", 0), (1, 2, "ok-at-3", 0), (2, 1, "down", -600), (2, 2, "ok-at-2", 25), (3, 1, "ok-at-1", 25)]
    rows = [(f, p, url, datetime.fromtimestamp(now + s, timezone.utc)) for f, p, url, s in polls]
    spark.createDataFrame(rows + rows[:2], POLLS).coalesce(1).write.parquet(f"{tmp_path}/polls")
    repeats = Repeats(max_requests=3, pause_s=3)

    def start():
        stream = stream_folder(spark, f"{tmp_path}/polls", POLLS)
        return start_append(poll_requests(stream, SERVICE, repeats), f"{tmp_path}/out", f"{tmp_path}/ck", processing_time="1 second")

    query = start()
    while not (query.lastProgress and query.lastProgress["batchId"] >= 1):
        time.sleep(0.2)
    query.stop()
    before = {(r.feed_id, r.poll_id, r.request) for r in stored_requests(spark, f"{tmp_path}/out").collect()}
    spark.createDataFrame(rows[:1], POLLS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/polls")  # answered already
    run_until_done(start(), spark, f"{tmp_path}/out", len(polls))

    found = {(r.feed_id, r.poll_id, r.request): r for r in stored_requests(spark, f"{tmp_path}/out").collect()}
    assert before < set(found) and len(found) == spark.read.parquet(f"{tmp_path}/out").count()
    assert set(found) == {(1, 1, 1), (1, 2, 1), (1, 2, 2), (1, 2, 3), (2, 1, 1), (2, 1, 2), (2, 1, 3), (2, 2, 1), (2, 2, 2), (3, 1, 1)}
    due = {k: r.due_at.astimezone(timezone.utc).timestamp() if r.due_at.tzinfo else r.due_at.replace(tzinfo=timezone.utc).timestamp() for k, r in found.items()}
    assert abs(due[1, 2, 2] - due[1, 2, 1] - 3.04) < 1e-3 and abs(due[1, 2, 3] - due[1, 2, 2] - 6.04) < 1e-3
    assert {found[k]["class"] for k in ((1, 1, 1), (1, 2, 3), (2, 2, 2))} == {"json_ok"} and found[2, 1, 3]["class"] == "transport"
    for k, r in found.items():
        assert r.body is None or json.loads(r.body)["asked"] / 1e6 >= due[k] - 1e-3  # never before it is due
