"""Array elements that are no objects keep their place as null slots, at every depth."""

import json

from feedframe.operators import crowding, stop_stats, stops

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary"


def log(spark, topic, *texts):
    return spark.createDataFrame([(topic, 0, i, None, 0, None, t.encode()) for i, t in enumerate(texts)], SCHEMA) \
        .selectExpr("topic", "partition", "offset", "timestamp_seconds(1772500000 + offset) as timestamp", "timestampType", "key", "value")


def stop(i, **members):
    return {"naptanId": f"s{i}", "lines": [{"id": "1"}], **members}


def test_lines_properties_and_children(spark):
    odd = stop(1, lines=[{"id": "7"}, 5, "x", None, {"id": "8"}, [1], '{"id": "9"}'],
               additionalProperties=[3, {"category": "c", "key": "k", "value": "v"}], children=["a", {"naptanId": "b"}, 4])
    page = json.dumps({"stopPoints": ["bad", stop(0), odd, stop(2, lines="no array")]})
    repeated = page.replace('"naptanId": "s1"', '"naptanId": "zz", "naptanId": "s1"')
    messages = log(spark, "stops-a", page, repeated)
    for offset in (0, 1):
        rows = {r.position: r for r in stops.stop_rows(messages).where(f"offset = {offset}").collect()}
        assert {p: r.naptanId for p, r in rows.items()} == {1: "s0", 2: "s1", 3: "s2"}
        # With a repeated member name the string that holds an object can't be told from one.
        assert rows[2].line_ids[:6] == ["7", None, None, None, "8", None]
        assert rows[3].line_ids is None
    assert stops.stop_rows(messages).where("offset = 0 and position = 2").first().line_ids[6] is None
    assert {tuple(r)[:2] for r in stop_stats.stop_lines(messages).where("naptanId = 's1'").collect()} >= {("s1", "7"), ("s1", "8")}
    assert [tuple(r)[:4] for r in stop_stats.stop_properties(messages).collect()] == [("s1", "c", "k", "v")]
    assert {tuple(r)[:2] for r in stop_stats.stop_children(log(spark, "stops-a", page)).collect()} == {("s1", "a"), ("s1", "b")}


def test_time_bands(spark):
    bands = [{"timeBand": "08:00-08:15", "percentageOfBaseLine": 0.5}, 7, {"timeBand": "08:15-08:30"}]
    messages = log(spark, "crowding-x", json.dumps({"naptan": "x", "daysOfWeek": [
        {"dayOfWeek": "MON", "timeBands": bands}, 1, {"dayOfWeek": "TUE"}]}))
    curves = {r.day_index: r for r in crowding.day_curves(messages).collect()}
    assert curves[0].timeBand == ["08:00-08:15", None, "08:15-08:30"]
    assert curves[0].percentageOfBaseLine == [0.5, None, None]
    assert curves[1].dayOfWeek is None and curves[2].dayOfWeek == "TUE" and curves[2].timeBand is None
    assert [(r.day_index, r.band_index) for r in crowding.band_rows(messages).collect()] == [(0, 0), (0, 2)]
    assert crowding.latest_profile(messages).count() == 2
