import json
import random

import pytest
from pyspark.sql import functions as F

from tests.brute import load
from feedframe.functions.json_values import canonical, read_json
from feedframe.operators.change_feed import stop_changes
from feedframe.plans import stop_jobs
from feedframe.schemas import ENVELOPE


def pages_of(rows):
    """Each topic's pages in order: message key and stops by id, read with the plain JSON module."""
    found = {}
    for r in rows:
        if not r["topic"].startswith("stops-") or r["timestampType"] != 0 or r["value"] is None:
            continue
        try:
            page = json.loads(r["value"].decode())
        except ValueError:
            continue
        if isinstance(page, dict) and isinstance(page.get("stopPoints"), list):
            stops = {}
            for s in page["stopPoints"]:
                if isinstance(s, dict) and isinstance(s.get("naptanId"), str):
                    stops.setdefault(s["naptanId"], s)
            found[r["topic"], r["timestamp"], r["partition"], r["offset"]] = stops
    return dict(sorted(found.items()))


def check(rows, changes):
    """Apply the changes in order: every page must come out, by the fewest steps and the right ops."""
    by_page = {}
    for c in changes:
        assert by_page.setdefault((c.topic, c.partition, c.offset), {}).setdefault(c.naptanId, c) is c
    topic = state = None
    for (name, timestamp, partition, offset), stops in pages_of(rows).items():
        state = dict(state) if name == topic else {}
        topic, before = name, dict(state)
        for naptan_id, c in by_page.pop((name, partition, offset), {}).items():
            assert c.op == ("delete" if naptan_id not in stops else "update" if naptan_id in before else "insert")
            if c.op == "delete":
                assert c.stop is None
                del state[naptan_id]
            else:
                state[naptan_id] = json.loads(c.stop)
                assert before.get(naptan_id) != state[naptan_id]
        assert state == stops
    assert not by_page


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_rebuild_every_page(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    check(load(base, "topic_log"), stop_jobs.stop_change_feed(spark, base).collect())


def test_made_up_pages(spark):
    """Pages made up for the test, in other member order, spacing and number formats."""
    rng = random.Random(4)
    rows = []
    for i in range(120):
        stops = [{"naptanId": f"n{k}", "lat": rng.choice([1, 2.5]), "x": {"a": 1, "b": [None, "é"]}} for k in rng.sample(range(6), rng.randint(0, 5))]
        stops += rng.choice([[], [5, "text", None, {"naptanId": 7}, {"lat": 3}], stops[:1], [{"naptanId": "n1", "late": True}]])
        text = json.dumps({"stopPoints": stops}, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < .5)
        text = text.replace("2.5", rng.choice(["2.5", "25e-1", "2.50"])).replace('"lat": 1,', rng.choice(['"lat": 1,', '"lat": 1.0,', '"lat": 0, "lat": 1,']))
        value = rng.choice([text.encode()] * 12 + [b"", None, b"\xff", b"[]", b'{"stopPoints": 3}', text.encode() + b"x"])
        rows.append((rng.choice(["stops-a", "stops-b"]), i % 2, i, rng.choice([0, 0, 0, 0, -1]), value))
    rows += rows[::7]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestampType int, value binary")
    log = log.select("topic", "partition", "offset", F.timestamp_seconds(1772500000 + F.floor(F.col("offset") / 5) * 900).alias("timestamp"),
                     "timestampType", F.lit(None).cast("binary").alias("key"), "value")
    check([r.asDict() for r in log.collect()], stop_changes(log).collect())
    assert stop_changes(spark.createDataFrame([], ENVELOPE)).count() == 0


def test_json_values_by_meaning():
    same = [["1", "1.0", "10e-1"], ["0", "-0.0", "0e7"], ["1e300", "10E299"], ["1e500", "10e499"],
            ["0.1234567890123456789", "1.234567890123456789e-1"], ['{"a":1,"b":[2]}', '{ "b":[2.0],"a":3,"a":1}'], ['"é"', '"\\u00e9"']]
    forms = [{canonical(read_json(t)) for t in texts} for texts in same]
    assert all(len(f) == 1 for f in forms) and len(set.union(*forms)) == len(same)
    for text in (None, "", "1 2", "NaN", "{'a':1}", b"\xff", "[" * 100_000):
        with pytest.raises(ValueError):
            read_json(text)
