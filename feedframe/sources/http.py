"""Fetching feed endpoints on executors, once or as an endless polling stream.

A *transport* is a function ``transport(url, timeout) -> (status_code, body)`` that
raises on transport failure. The default uses the standard library's HTTP client;
tests and offline runs pass their own. Transports are named by an import path
(``"package.module:function"``) so executors can import them.

``fetch`` spreads a table of URLs over tasks with ``mapInPandas``; the number of
tasks bounds the load on the remote services. Every call of a transport is a real
request, so callers land responses once (see ``fetch_once``) instead of running
two actions on a fetching DataFrame.
"""

from __future__ import annotations

import importlib
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Transport = Callable[[str, float], tuple[int, str]]

RESPONSE_SCHEMA = ("topic string, url string, fetched_at timestamp, status_code int, "
                   "elapsed_ms int, body string, error string")
DEFAULT_TRANSPORT = "feedframe.sources.http:urllib_transport"
#: Characters of URLs and bodies after which responses leave the Python worker.
FRAME_CHARS = 4 << 20


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; any HTTP status is a response, only transport failures raise."""
    req = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def load_transport(path: str) -> Transport:
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def call(transport: Transport, topic: str, url: str, timeout: float,
         on_error: str = "row") -> dict:
    """One request as a response row; failures become rows unless ``on_error='raise'``."""
    start = time.monotonic()
    fetched_at = datetime.now(timezone.utc)
    status, body, error = None, None, None
    try:
        if not url:
            raise ValueError("empty URL")
        status, body = transport(url, timeout)
    except Exception as err:
        if on_error == "raise":
            raise
        error = f"{type(err).__name__}: {err}"
    return {"topic": topic, "url": url, "fetched_at": fetched_at, "status_code": status,
            "elapsed_ms": int((time.monotonic() - start) * 1000), "body": body, "error": error}


def response_frames(endpoints: Iterator[pd.DataFrame], transport: Transport, timeout: float,
                    on_error: str = "row", keep: Sequence[str] = (),
                    most: int = FRAME_CHARS) -> Iterator[pd.DataFrame]:
    """The responses of all endpoints in frames of about ``most`` characters.

    A worker thus holds a few bodies at a time, however many endpoints it is given at once.
    """
    for pdf in endpoints:
        rows, begin, size = [], 0, 0
        for i, (topic, url) in enumerate(zip(pdf["topic"], pdf["url"]), 1):
            rows.append(call(transport, topic, url, timeout, on_error))
            size += len(url or "") + len(rows[-1]["body"] or "")
            if size >= most or i == len(pdf):
                responses = pd.DataFrame(rows, columns=["topic", "url", "fetched_at", "status_code",
                                                        "elapsed_ms", "body", "error"])
                yield pd.concat([pdf[list(keep)].iloc[begin:i].reset_index(drop=True), responses], axis=1)
                rows, begin, size = [], i, 0


def fetch(endpoints: DataFrame, transport: str = DEFAULT_TRANSPORT, timeout: float = 10.0,
          on_error: str = "row", tasks: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Responses for a table or stream of ``(topic, url)`` endpoints, fetched on executors.

    Columns of the endpoints named in ``keep`` come first, as they are.
    """
    kept = endpoints.select(*keep)
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from response_frames(batches, load_transport(transport), timeout, on_error, keep)

    eps = endpoints.select("topic", "url", *keep)
    if tasks:
        eps = eps.repartition(tasks, "url")
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields]
    return eps.mapInPandas(run, ", ".join([*columns, RESPONSE_SCHEMA]))


def fetch_once(spark: SparkSession, endpoints: DataFrame, output: str,
               transport: str = DEFAULT_TRANSPORT, timeout: float = 10.0,
               tasks: int | None = None) -> DataFrame:
    """Fetch every endpoint once, store the responses, and return the stored table.

    Later actions read the stored responses, so no URL is requested twice.
    """
    fetch(endpoints, transport, timeout, tasks=tasks).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def enabled_endpoints(feeds: DataFrame) -> DataFrame:
    return feeds.where(F.col("enabled")).select("feed_id", "topic", "url", "poll_seconds")
