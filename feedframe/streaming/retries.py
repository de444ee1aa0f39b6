"""Repeat failed polls after growing pauses, as one stateful stream.

Each poll is a key of its own. A request is made once it is due; when it fails, the poll's
state keeps what is needed to ask again, and a timer wakes it at the next due time. Polls
that wait hold up no others, and state and timers are part of the stream's checkpoint, so
they outlive a restart. A poll that was answered leaves a mark, so that it isn't repeated when
its row arrives again.

Due times follow from each other, not from the clock: a stream that was stopped for a while
makes the overdue requests at once and gives the same rows.

Requests of a micro-batch that fails are made again with it; their rows are stored once.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedframe.functions.json_values import read_json
from feedframe.functions.payload import fetch_class
from feedframe.sources.http import call, load_transport, urllib_transport

#: Answers a URL's n-th request with ``status_code``, ``elapsed_ms``, ``body`` and ``error``.
Service = Callable[[str, int], dict]
DEFAULT_SERVICE = "feedframe.streaming.retries:over_http"

REQUESTS = ("feed_id long, poll_id long, request int, due_us long, next_us long, status_code int, "
            "elapsed_ms int, body string, error string")
ANSWER = ["status_code", "elapsed_ms", "body", "error"]


@dataclass(frozen=True)
class Repeats:
    """``pause_s`` seconds before the second request, twice as long before each further one."""

    max_requests: int = 3
    pause_s: float = 5.0
    #: How long an answered poll is remembered.
    remember_s: int = 7 * 86_400


def over_http(url: str, request: int) -> dict:
    return call(urllib_transport, "", url, timeout=10.0)


def answered(answer: dict) -> bool:
    """Whether the response is usable: JSON with a status of success."""
    if answer["error"] is not None or not 200 <= (answer["status_code"] or 0) <= 299:
        return False
    try:
        read_json(answer["body"])
    except ValueError:
        return False
    return True


def due_requests(url: str, made: int, due_us: int, now_us: int, service: Service, repeats: Repeats) -> Iterator[dict]:
    """Make a poll's requests that are due, from the one after ``made`` on. ``next_us`` is null in its last one."""
    while due_us is not None and due_us <= now_us:
        made += 1
        answer = service(url, made)
        following = None
        if made < repeats.max_requests and not answered(answer):
            following = due_us + 1000 * int(answer["elapsed_ms"] or 0) + int(1e6 * repeats.pause_s * 2 ** (made - 1))
        yield {"request": made, "due_us": due_us, "next_us": following, **{k: answer[k] for k in ANSWER}}
        due_us = following


def poll_requests(polls: DataFrame, service: str = DEFAULT_SERVICE, repeats: Repeats = Repeats()) -> DataFrame:
    """Every request of a stream of ``polls(feed_id, poll_id, url, due_at)``, repeats included.

    ``service`` is an import path, as executors load it. ``next_us`` is when the poll will be
    repeated, in microseconds since 1970, or null.
    """

    def ask(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs() * 1000
        if state.hasTimedOut:
            url, made, due = state.get
        else:
            first = next(rows).iloc[0]
            for _ in rows:  # copies of the poll
                pass
            url, made, due = state.get if state.exists else (first["url"], 0, int(first["due_us"]))
        if due is None and state.hasTimedOut:
            state.remove()
            return
        found = list(due_requests(url, made, due, now, load_transport(service), repeats))
        if found:
            made, due = found[-1]["request"], found[-1]["next_us"]
        state.update((None if due is None else url, made, due))
        state.setTimeoutDuration(1000 * repeats.remember_s if due is None else max(1, -(-(due - now) // 1000)))
        if found:
            yield pd.DataFrame(found).assign(feed_id=key[0], poll_id=key[1])[[c.split()[0] for c in REQUESTS.split(", ")]].astype(
                {"next_us": "Int64", "status_code": "Int32", "elapsed_ms": "Int32"})

    rows = polls.select("feed_id", "poll_id", "url", F.unix_micros("due_at").alias("due_us"))
    return rows.groupBy("feed_id", "poll_id").applyInPandasWithState(
        ask, REQUESTS, "url string, made int, due_us long", "append", GroupStateTimeout.ProcessingTimeTimeout)


def stored_requests(spark: SparkSession, path: str) -> DataFrame:
    """``feed_id, poll_id, request, due_at, status_code, class, body, error`` of the stored requests."""
    return spark.read.parquet(path).select(
        "feed_id", "poll_id", "request", F.timestamp_micros("due_us").alias("due_at"), "status_code",
        fetch_class(F.col("status_code"), F.col("body"), F.col("error")).alias("class"), "body", "error")


def run_until_done(query: StreamingQuery, spark: SparkSession, path: str, polls: int, every_s: float = 1.0) -> None:
    """Stop a stream of requests, stored under ``path``, once ``polls`` polls have had their last one.

    The stream itself never ends, as its timers go on.
    """
    while query.isActive:
        time.sleep(every_s)
        if query.lastProgress and spark.read.schema(REQUESTS).parquet(path).where("next_us is null").count() >= polls:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
