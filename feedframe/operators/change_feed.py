"""A change feed of stop pages: which stops a page inserts, updates and deletes.

Most pages repeat the one before. So pages are first reduced to one short key per stop, a
digest of its JSON value and its id. Neighbouring pages are compared by these keys, and
only pages with changes are read again for the stops' texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedframe.functions.json_values import canonical, read_json, valid_text
from feedframe.functions.payload import STRICT_JSON
from feedframe.operators.messages import distinct_messages, pick_messages
from feedframe.operators.sequence import hour_bucket, with_previous
from feedframe.schemas import MESSAGE_KEY
from feedframe.session import materialize

DIGEST_CHARS = 32
ORDER = ["timestamp", "partition", "offset"]


def page_keys(value: bytes | None) -> tuple[list[str], list[int]] | None:
    """Key and position of each stop of a page, sorted by key; null when the payload is no stop page.

    A stop is an element with a string ``naptanId``; the first one counts when an id repeats.
    """
    try:
        page = read_json(value)
    except ValueError:
        return None
    stops = page.get("stopPoints") if isinstance(page, dict) else None
    if not isinstance(stops, list):
        return None
    first: dict[str, tuple[str, int]] = {}
    for position, stop in enumerate(stops):
        naptan_id = stop.get("naptanId") if isinstance(stop, dict) else None
        if isinstance(naptan_id, str) and naptan_id not in first:
            digest = hashlib.sha256(canonical(stop).encode()).hexdigest()[:DIGEST_CHARS]
            first[naptan_id] = digest + valid_text(naptan_id), position
    found = sorted(first.values())
    return [key for key, _ in found], [position for _, position in found]


@F.pandas_udf(T.StructType([T.StructField("keys", T.ArrayType(T.StringType())), T.StructField("positions", T.ArrayType(T.IntegerType()))]))
def _page_keys(values: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in values:
        yield pd.DataFrame([page_keys(v) or (None, None) for v in batch], columns=["keys", "positions"])


def stop_changes(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp, naptanId, op, stop``: how each page differs from the one before.

    Pages of a topic are ordered by time, partition and offset; the first is compared with an
    empty page. ``stop`` is the new element as JSON text, null for a deleted stop. Applying a
    topic's rows in order gives the stops of every page. Messages that are no stop page are
    passed over.
    """
    pages = messages.where(F.col("timestampType") == 0).select(*MESSAGE_KEY, "timestamp", _page_keys("value").alias("page"))
    pages = materialize(distinct_messages(pages).where("page.keys is not null"))
    pages = with_previous(pages, ["topic"], ORDER, ["page"], hour_bucket("timestamp"))

    def ids(keys):
        return F.transform(keys, lambda key: F.substr(key, F.lit(DIGEST_CHARS + 1)))

    now, before = F.col("page.keys"), F.coalesce("prev.page.keys", F.array().cast("array<string>"))
    changed = pages.where(~now.eqNullSafe(before)).select(
        *MESSAGE_KEY, "timestamp", "page", F.array_except(now, before).alias("new"),
        F.array_except(ids(now), ids(before)).alias("inserted"), F.array_except(ids(before), ids(now)).alias("deleted"))
    written = F.transform("new", lambda key: F.struct(
        F.substr(key, F.lit(DIGEST_CHARS + 1)).alias("naptanId"),
        F.get("page.positions", F.array_position("page.keys", key).cast("int") - 1).alias("position")))
    written = F.transform(written, lambda stop: F.struct(
        stop.naptanId.alias("naptanId"), F.when(F.array_contains("inserted", stop.naptanId), "insert").otherwise("update").alias("op"), stop.position.alias("position")))
    removed = F.transform("deleted", lambda i: F.struct(i.alias("naptanId"), F.lit("delete").alias("op"), F.lit(None).cast("int").alias("position")))
    changes = materialize(changed.select(*MESSAGE_KEY, "timestamp", F.inline(F.concat(written, removed))))
    return _with_texts(messages, changes)


def _with_texts(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Read the changed pages again and add each change's element."""
    pages = pick_messages(messages, changes.where("position is not null"))
    stops = F.from_json(F.col("value").cast("string"), "stopPoints array<string>", STRICT_JSON)["stopPoints"]
    texts = pages.select(*MESSAGE_KEY, F.posexplode(stops).alias("position", "stop"))
    return (changes.join(texts, [*MESSAGE_KEY, "position"], "left")
            .select(*MESSAGE_KEY, "timestamp", "naptanId", "op", "stop"))
