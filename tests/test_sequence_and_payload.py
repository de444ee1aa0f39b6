"""Ordered-scan helpers with tiny buckets, and payload expressions on odd inputs."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedframe.functions.payload import fetch_class, is_json, parse_document, payload_class, url_host
from feedframe.functions.json_values import json_digest
from feedframe.operators.sequence import with_next, with_previous, with_running


def _data(seed: int, n: int = 300):
    rnd = random.Random(seed)
    # One hot group holds most rows, as a skewed topic would.
    return [(("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}"), rnd.randint(0, 200), i,
             rnd.randint(-5, 5)) for i in range(n)]


def test_ordered_scans_cross_bucket_borders(spark):
    rows = _data(7)
    df = spark.createDataFrame(rows, "g string, t long, i long, v long")
    bucket = F.floor(F.col("t") / 7)
    order = ["t", "i"]
    prev = {r["i"]: r["prev"] for r in with_previous(df, ["g"], order, ["i"], bucket).collect()}
    nxt = {r["i"]: r["next"] for r in with_next(df, ["g"], order, ["i"], bucket).collect()}
    run = {r["i"]: (r["s"], r["m"]) for r in with_running(
        with_running(df, ["g"], order, F.col("v"), bucket, "s"),
        ["g"], order, F.col("v"), bucket, "m", how="max", inclusive=False).collect()}
    groups = {}
    for g, t, i, v in rows:
        groups.setdefault(g, []).append((t, i, v))
    for g, xs in groups.items():
        xs.sort()
        total, best = 0, None
        for k, (t, i, v) in enumerate(xs):
            assert (prev[i]["i"] if prev[i] else None) == (xs[k - 1][1] if k else None)
            assert (nxt[i]["i"] if nxt[i] else None) == (xs[k + 1][1] if k + 1 < len(xs) else None)
            total += v
            assert run[i] == (total, best)
            best = v if best is None else max(best, v)


ODD = ["", " ", "{}", "[]", "1", "-0", "1e5", '"s"', "null", "true", " {\"a\":1} ", "{\"a\":1} x",
       "{\"a\":1}]", "1,2", "NaN", "Infinity", "{a:1}", "[1,]", "{\"a\":[1,2", "tru", "01",
       "\"\\u00e9\"", "{\"a\":{\"b\":[null,1.5e-3]}}", "<html>", "[1] [2]"]


def _python_is_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return True
    except Exception:
        return False


def test_is_json_matches_python_parser(spark):
    df = spark.createDataFrame([(t,) for t in ODD], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", is_json("t").alias("ok")).collect()}
    assert got == {t: _python_is_json(t) for t in ODD}


@settings(max_examples=25, deadline=None)
@given(st.recursive(st.none() | st.booleans() | st.integers() | st.text(max_size=5),
                    lambda c: st.lists(c, max_size=3) | st.dictionaries(st.text(max_size=3), c, max_size=3),
                    max_leaves=8))
def test_is_json_accepts_any_encoded_value(spark, value):
    text = json.dumps(value)
    assert spark.createDataFrame([(text,)], "t string").select(is_json("t")).first()[0]


def test_payload_and_fetch_classes(spark):
    values = [None, b"", b"  ", b"\xff\xfe", b"{bad", b'{"statusCode":429}', b'{"a":1}', b"[1]", b"7"]
    df = spark.createDataFrame([(v,) for v in values], "v binary")
    got = [r[0] for r in df.select(payload_class("v")).collect()]
    assert got == ["null", "empty", "empty", "not_utf8", "not_json", "error", "object", "array",
                   "scalar"]
    rows = [(None, None, "timeout"), (200, " ", None), (200, '{"a":1}', None), (404, "[]", None),
            (200, " <html>", None), (200, '{"a":', None), (200, "text", None)]
    f = spark.createDataFrame(rows, "s int, b string, e string")
    got = [r[0] for r in f.select(fetch_class(F.col("s"), F.col("b"), F.col("e"))).collect()]
    assert got == ["transport", "empty", "json_ok", "json_error", "markup", "broken_json", "other"]


def test_url_host(spark):
    urls = ["https://API.Example.org/x?y=1", "http://h:8080/p", "https://h?q", "no-scheme"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in df.select(url_host("u")).collect()] == ["api.example.org", "h", "h", None]


def test_documents_are_exactly_one_object(spark):
    """Texts made up for the test: a page with more behind it, in a list, or with repeated names."""
    want = {'{"a":1}': 1, ' {"a":1}\n': 1, '{"a":1,"a":2}': 2, '{"a":1}{"b":1}': None, '{"a":1}}': None,
            '{"a":1} junk}': None, '{"a":1},{"a":2}': None, '{"a":1}],[{}': None, '{"a":1},"v":{}': None, '[{"a":1}]': None}
    df = spark.createDataFrame([(t,) for t in want], "t string")
    got = df.select("t", parse_document(F.col("t").cast("binary"), "a int").alias("d"), is_json("t").alias("ok")).collect()
    assert {r.t: r.d.a for r in got} == want
    assert {r.t: r.ok for r in got} == {t: _python_is_json(t) for t in want}


def test_elements_that_are_no_objects_keep_their_slot(spark):
    """Pages made up for the test, with texts and numbers among the stops."""
    want = {'{"n":1,"s":["x",{"a":1},null,3,"{\\"a\\":2}",{"a":"y"}]}': (1, [None, 1, None, None, None, None], 2),
            '{"n":1,"s":[{"a":1}]}': (1, [1], 1), '{"n":1,"s":[]}': (1, [], 0), '{"n":1,"s":"x"}': (1, None, None), '{"n":1}': (1, None, None)}
    df = spark.createDataFrame([(t,) for t in want], "t string")
    schema = T.StructType().add("n", "integer").add("s", T.ArrayType(T.StructType().add("a", "integer")))
    for r in df.select("t", parse_document(F.col("t").cast("binary"), schema).alias("d")).collect():
        slots = r.d.s if r.d.s is None else [x and x.a for x in r.d.s]
        filled = r.d.s if r.d.s is None else sum(x is not None for x in r.d.s)
        assert (r.d.n, slots, filled) == want[r.t]


def test_numbers_compare_by_value(spark):
    same = [['{"a":100}', '{"a":1e2}', '{"a": 1.0E+2}'], ["[10000000]", "[1e7]"], ["-0.00000015", "-1.5e-7"], ["[0]", "[-0.0]", "[0e0]"]]
    other = ['{"a":"1e2"}', '{"a":"100"}', "[1e300]", "[1e301]"]
    df = spark.createDataFrame([(t,) for t in [*sum(same, []), *other]], "t string")
    got = {r.t: r.d for r in df.select("t", json_digest(F.col("t").cast("binary")).alias("d")).collect()}
    assert all(len({got[t] for t in texts}) == 1 for texts in same)
    assert len(set(got.values())) == len(same) + len(other)
