"""An endless stream of feed responses: every enabled feed polled on its own period.

``FeedPollSource`` is a Python streaming data source. Its offset is a wall-clock
second. For a micro-batch ending at second ``t`` a feed with period ``p`` is due
when ``floor(t / p)`` has moved past its value at the batch start; it is polled
once, with poll number ``floor(t / p)``, so a restart from the checkpoint never
repeats a poll it committed and polls missed while stopped are not made up.
Due feeds are spread over input partitions, so requests run on executors.

The feed list is a small configuration table; it travels to the source as a JSON
option, together with the import path of the transport.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from feedframe.sources.http import DEFAULT_TRANSPORT, call, enabled_endpoints, load_transport

POLL_SCHEMA = ("feed_id bigint, topic string, url string, poll_id bigint, fetched_at timestamp, "
               "status_code int, elapsed_ms int, body string, error string")


class PollPartition(InputPartition):
    def __init__(self, polls: list[dict]):
        self.polls = polls


class FeedPollReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.feeds = json.loads(options["feeds"])
        self.transport = options.get("transport", DEFAULT_TRANSPORT)
        self.timeout = float(options.get("timeout", "10"))
        self.tasks = max(1, int(options.get("tasks", "8")))

    def _now(self) -> int:
        return int(time.time())

    def initialOffset(self) -> dict:
        longest = max((int(f["poll_seconds"]) for f in self.feeds), default=1)
        return {"second": self._now() - longest}

    def latestOffset(self) -> dict:
        return {"second": self._now()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        s, e = int(start["second"]), int(end["second"])
        due = []
        for f in self.feeds:
            p = max(1, int(f["poll_seconds"]))
            if e // p > s // p:
                due.append({**f, "poll_id": e // p})
        if not due:
            return []
        n = min(self.tasks, len(due))
        return [PollPartition(due[i::n]) for i in range(n)]

    def read(self, partition: PollPartition) -> Iterator[tuple]:
        transport = load_transport(self.transport)
        for f in partition.polls:
            r = call(transport, f["topic"], f["url"], self.timeout)
            yield (int(f["feed_id"]), f["topic"], f["url"], int(f["poll_id"]), r["fetched_at"],
                   r["status_code"], r["elapsed_ms"], r["body"], r["error"])

    def commit(self, end: dict) -> None:
        return None


class FeedPollSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feed_poll"

    def schema(self) -> str:
        return POLL_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FeedPollReader(self.options)


def poll_stream(spark: SparkSession, feeds: DataFrame, transport: str = DEFAULT_TRANSPORT,
                timeout: float = 10.0, tasks: int = 8) -> DataFrame:
    """A streaming DataFrame of responses of every enabled feed, polled on its period."""
    spark.dataSource.register(FeedPollSource)
    rows = [r.asDict() for r in enabled_endpoints(feeds).collect()]
    return (spark.readStream.format("feed_poll")
            .option("feeds", json.dumps(rows, default=str))
            .option("transport", transport).option("timeout", str(timeout))
            .option("tasks", str(tasks)).load())
