from datetime import date

from feedframe.operators.stop_sketches import distinct_stops
from feedframe.plans import stop_jobs
from tests import brute


def test_spans_are_close_to_exact_counts(spark, tables_dir, tmp_path):
    seen = {}
    for m in brute.load(tables_dir, "topic_log"):
        page = brute.parse_json(brute.utf8(m["value"]))[1] if m["topic"].startswith("stops-") and m["timestampType"] == 0 else None
        for s in (page.get("stopPoints") or [] if isinstance(page, dict) else []):
            if isinstance(s, dict) and s.get("naptanId") is not None:
                seen.setdefault(m["timestamp"].date(), set()).add(s["naptanId"])
    out = f"{tmp_path}/sketches"
    rows = {r.last_day: r.stops for r in stop_jobs.distinct_stops_trailing(spark, tables_dir, days=3, output=out).collect()}
    assert set(rows) == set(seen)
    for day, found in rows.items():
        exact = len(set().union(*(ids for d, ids in seen.items() if 0 <= (day - d).days < 3)))
        assert abs(found - exact) <= 0.05 * exact
    again = {r.last_day: r.stops for r in stop_jobs.distinct_stops_trailing(spark, tables_dir, days=3, output=out).collect()}
    assert again == rows
    spans = spark.createDataFrame([(date(2026, 3, 2), date(2026, 3, 8)), (date(1999, 1, 1), date(1999, 1, 2))], "first_day date, last_day date")
    whole, none = distinct_stops(spark.read.parquet(out), spans).orderBy("first_day", ascending=False).collect()
    assert abs(whole.stops - len(set().union(*seen.values()))) <= 0.05 * whole.stops and none.stops == 0
