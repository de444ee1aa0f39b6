import json
from decimal import Decimal

from pyspark.sql import functions as F

from feedframe.operators.schemaless import SchemalessTable
from feedframe.plans import topic_jobs
from tests import brute


def exact(text):
    return json.loads(text, parse_int=Decimal, parse_float=Decimal)


def compact(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, default=lambda d: int(d) if d == int(d) else float(d))


def expected(messages):
    """Every record with all members, typed by looking through all records first."""
    rows, kinds = {}, {}
    for m in brute.distinct_messages(messages):
        ok, _ = brute.parse_json(brute.utf8(m["value"]))
        found = exact(m["value"].decode()) if ok else None
        for i, r in enumerate(found if isinstance(found, list) else []):
            if isinstance(r, dict):
                rows[m["partition"], m["offset"], i] = r
                for k, v in r.items():
                    k = k.encode("utf-8", "replace").decode()
                    kinds.setdefault(k, set())
                    if v is not None:
                        kinds[k].add(type(v) if type(v) in (bool, Decimal) else str)
    return {key: {k: v if (v := r.get(k)) is None or len(own) == 1 and str not in own or isinstance(v, str) else compact(v)
                  for k, own in kinds.items()} for key, r in rows.items()}


def found(table):
    rows = table.as_json().collect()
    assert len({(r.partition, r.offset, r.position) for r in rows}) == len(rows)
    return {(r.partition, r.offset, r.position): exact(r.record) for r in rows}


def test_severity_feed(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    rows = topic_jobs.schemaless_feed_table(spark, tables_dir).collect()
    want = expected([m for m in brute.load(tables_dir, "topic_log") if m["topic"] == "severity"])
    assert {(r.partition, r.offset, r.position): exact(r.record) for r in rows} == want and len(rows) == len(want) > 0


def test_later_runs_keep_earlier_values(spark, tmp_path):
    """Messages made up for the test: each run brings new members or wider types."""
    runs = [['[{"a":1,"B":true,"t":"x\\"y"},5,{"a":2e1,"a":30}]', "no json", '{"a":1}'],
            ['[{"a":7}]'],                                                        # nothing new: appended
            ['[{"a":1.25,"b":1,"odd name":{"k":[1.5,null]}}]'],                  # decimals; b besides B
            ['[{"a":"text","B":false,"":12345678901234567890123456789012345678901234567890}]', "[]", None],
            ['[{"a":null,"t":[1,"é"],"B":0,"\\ud800":null}]', '[{"late":1}]']]
    messages, table = [], SchemalessTable(spark, str(tmp_path))
    versions = []
    for texts in runs:
        messages += [{"topic": "odd", "partition": 0, "offset": len(messages) + i, "value": t and t.encode()} for i, t in enumerate(texts)]
        log = spark.createDataFrame([tuple(m.values()) for m in messages + messages[:1]], "topic string, partition int, offset bigint, value binary")
        table.load(log.withColumn("timestamp", F.timestamp_seconds("offset")))
        assert found(table) == expected(messages)
        versions.append(table._current()[0])
    assert versions == [1, 1, 2, 3, 4]
    assert dict(table.table().dtypes)["a"] == "string"


def test_empty_log(spark, tmp_path):
    table = SchemalessTable(spark, str(tmp_path))
    table.load(spark.createDataFrame([], "topic string, partition int, offset bigint, timestamp timestamp, value binary"))
    assert table.as_json().count() == 0
