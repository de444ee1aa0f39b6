"""Schema drift: every JSON path seen in payloads per feed kind, with its JSON types.

Walking an arbitrary JSON tree has no built-in Spark expression, so each task walks
its batch of distinct payloads with a small Python helper inside ``mapInPandas``
(Arrow batches) and emits the (path, type) pairs of each. Spark deduplicates the
payloads beforehand and sums message counts per kind, path and type afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.functions.payload import is_json, utf8_text
from feedframe.schemas import CROWDING, MESSAGE_KEY, STOP_PAGE, declared_paths

DECLARED = {"stops": set(declared_paths(STOP_PAGE)), "crowding": set(declared_paths(CROWDING))}


def json_type(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def paths_of(doc: object) -> set[tuple[str, str]]:
    """Distinct (path, json_type) pairs of a parsed JSON document."""
    seen: set[tuple[str, str]] = set()
    stack: list[tuple[str, object]] = [("", doc)]
    while stack:
        path, node = stack.pop()
        seen.add((path, json_type(node)))
        if isinstance(node, dict):
            for k, v in node.items():
                stack.append((f"{path}.{k}" if path else k, v))
        elif isinstance(node, list):
            for v in node:
                stack.append((f"{path}[]", v))
    return seen


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"kind": [], "path": [], "json_type": [], "messages": []}
        for kind, n, ok, text in zip(pdf["kind"], pdf["messages"], pdf["ok"], pdf["text"]):
            if not ok:
                continue
            for path, jt in paths_of(json.loads(text)):
                out["kind"].append(kind)
                out["path"].append(path)
                out["json_type"].append(jt)
                out["messages"].append(int(n))
        yield pd.DataFrame(out)


def schema_drift(log: DataFrame) -> DataFrame:
    """JSON paths and types per feed kind, with the number of messages showing each.

    Identical payloads repeat for hours, so each distinct payload (by SHA-256, per
    kind) is walked once and weighted by the number of distinct messages carrying
    it. Validity travels as a column and the Python side skips invalid payloads; a
    filter here would be moved below the scan's redistribution.
    """
    text = utf8_text("value")
    kind = F.substring_index(F.col("topic"), "-", 1).alias("kind")
    digest = F.sha2(F.col("value"), 256).alias("digest")
    keyed = log.select(kind, digest, *MESSAGE_KEY)
    counts = (keyed.distinct().groupBy("kind", "digest")
              .agg(F.count(F.lit(1)).alias("messages")))
    payloads = (log.select(kind, digest, "value")
                .groupBy("kind", "digest").agg(F.first("value").alias("value")))
    docs = payloads.join(counts, ["kind", "digest"]).select(
        "kind", "messages", is_json(text).alias("ok"), text.alias("text"))
    paths = docs.mapInPandas(_walk, "kind string, path string, json_type string, messages long")
    counted = paths.groupBy("kind", "path", "json_type").agg(F.sum("messages").alias("messages"))
    stops = F.array(*[F.lit(p) for p in sorted(DECLARED["stops"])])
    crowd = F.array(*[F.lit(p) for p in sorted(DECLARED["crowding"])])
    declared = (F.when(F.col("kind") == "stops", F.array_contains(stops, F.col("path")))
                .when(F.col("kind") == "crowding", F.array_contains(crowd, F.col("path")))
                .otherwise(F.lit(False)))
    return counted.select("kind", "path", "json_type", F.col("messages").cast("long"),
                          declared.alias("declared"))
