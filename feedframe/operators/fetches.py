"""Fetch-log operators: classify attempts and report feed health.

A fetch-log row is one HTTP attempt of one poll of one feed. Rows repeated with the
same ``fetch_id`` are copies. Every job first narrows rows to the few columns it
needs (the body becomes a class and a byte count) and only then deduplicates, so
no shuffle moves response bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.payload import fetch_class, is_json, url_host
from feedframe.functions.time import seconds_between, utc_floor, utc_hour
from feedframe.operators.sequence import block_bucket, with_previous

ATTEMPT_COLUMNS = ["fetch_id", "feed_id", "poll_id", "attempt", "topic", "url", "fetched_at",
                   "status_code", "elapsed_ms"]


def attempts(fetch_log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct attempts with ``class`` and ``body_bytes`` instead of the body."""
    cols = [*ATTEMPT_COLUMNS, *(extra or [])]
    checked = fetch_log.select(*cols, "body", "error", is_json(F.col("body")).alias("_valid"))
    narrow = checked.select(
        *cols,
        fetch_class(F.col("status_code"), F.col("body"), F.col("error"), F.col("_valid"))
        .alias("class"),
        F.octet_length("body").cast("int").alias("body_bytes"))
    return narrow.dropDuplicates(["fetch_id"])


def fetch_outcomes(fetch_log: DataFrame) -> DataFrame:
    a = attempts(fetch_log)
    return a.select("fetch_id", "feed_id", "poll_id", "attempt", "status_code", "class",
                    "body_bytes")


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def health_figures(a: DataFrame) -> list[Column]:
    """Hourly health aggregates over distinct attempts grouped by feed and hour."""
    ok = F.col("class") == "json_ok"
    responded = F.col("status_code").isNotNull()
    return [
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("poll_id").alias("polls"),
        F.count_distinct(F.when(ok, F.col("poll_id"))).alias("ok_polls"),
        _count_if(F.col("class") == "transport").alias("transport_errors"),
        _count_if(F.col("status_code") == 429).alias("rate_limited"),
        _count_if(F.col("status_code").between(500, 599)).alias("server_errors"),
        F.avg(F.when(responded, F.col("elapsed_ms"))).alias("mean_elapsed_ms"),
        F.max(F.when(responded, F.col("elapsed_ms"))).alias("max_elapsed_ms"),
    ]


def feed_health_hourly(fetch_log: DataFrame) -> DataFrame:
    a = attempts(fetch_log).withColumn("hour", utc_hour("fetched_at"))
    return a.groupBy("feed_id", "hour").agg(*health_figures(a))


def poll_accounting(fetch_log: DataFrame, feeds: DataFrame, counts: DataFrame) -> DataFrame:
    """Per feed and UTC day: polls due, started, logged and delivered, and what is missing.

    ``counts`` has what each polling process reports itself. A poll's day is that of its
    scheduled instant, ``poll_id * poll_seconds`` after 1970-01-01.
    """
    reported = counts.dropDuplicates(["count_id"]).groupBy("feed_id", "day").agg(
        F.sum("due").alias("due"), F.sum("started").alias("started"))
    period = feeds.dropDuplicates(["feed_id"]).select("feed_id", "poll_seconds")
    day = F.floor(F.col("poll_id") * F.col("poll_seconds") / 86_400).cast("int")
    polls = (attempts(fetch_log).groupBy("feed_id", "poll_id")
             .agg(F.max((F.col("class") == "json_ok").cast("int")).alias("ok"))
             .join(period, "feed_id")
             .select("feed_id", F.date_add(F.lit("1970-01-01").cast("date"), day).alias("day"), "ok")
             .where(F.col("day").isNotNull()))
    logged = polls.groupBy("feed_id", "day").agg(F.count(F.lit(1)).alias("logged"),
                                                 F.sum("ok").alias("delivered"))
    both = reported.join(logged, ["feed_id", "day"], "full").fillna(0, ["logged", "delivered"])
    return both.select("feed_id", "day", "due", "started", "logged", "delivered",
                       (F.col("due") - F.col("started")).alias("missed"),
                       (F.col("started") - F.col("logged")).alias("unlogged"))


def delivery_audit(fetch_log: DataFrame, send_log: DataFrame) -> DataFrame:
    """One row per fetch with its sends and what became of it.

    Response bodies become a flag in the scan and confirmed sends one row per fetch, so
    that neither bodies nor lists of sends are shuffled.
    """
    fine = F.col("error").isNull() & F.col("status_code").isNotNull() & is_json("body")
    fetched = fetch_log.select("fetch_id", "topic", fine.alias("fine")).dropDuplicates(["fetch_id"])
    acked = F.col("acked_at").isNotNull()
    to = F.when(acked, F.col("topic"))
    sent = (send_log.select("send_id", "fetch_id", "topic", "acked_at").dropDuplicates(["send_id"])
            .groupBy("fetch_id").agg(
                F.count(F.lit(1)).alias("sends"), F.count("acked_at").alias("confirmed"),
                F.min("acked_at").alias("first_ack"), F.min(to).alias("least"),
                F.max(to).alias("greatest"), F.count(to).alias("named")))
    both = fetched.join(sent, "fetch_id", "full").fillna(0, ["sends", "confirmed", "named"])
    same = (F.col("least").eqNullSafe(F.col("topic")) & F.col("greatest").eqNullSafe(F.col("topic"))
            & (F.col("topic").isNull() | (F.col("named") == F.col("confirmed"))))
    status = (F.when(F.col("fine").isNull(), "unlogged")
              .when(~F.col("fine") & (F.col("confirmed") > 0), "unexpected")
              .when(~F.col("fine"), "rejected")
              .when(F.col("confirmed") == 0, "lost")
              .when(~same, "misrouted")
              .when(F.col("confirmed") > 1, "repeated")
              .otherwise("landed"))
    return both.select("fetch_id", "topic", "sends", "confirmed", "first_ack", status.alias("status"))


def poll_outcomes(a: DataFrame) -> DataFrame:
    """One row per (feed_id, poll_id): attempt numbers, attempt-1 class, success times."""
    ok = F.col("class") == "json_ok"
    return a.groupBy("feed_id", "poll_id").agg(
        F.count_distinct("attempt").alias("attempt_numbers"),
        F.max("attempt").alias("max_attempt"),
        F.max(F.when(F.col("attempt") == 1, ok.cast("int"))).alias("first_ok"),
        F.max(F.when(F.col("attempt") > 1, ok.cast("int"))).alias("later_ok"),
        F.max(ok.cast("int")).alias("any_ok"),
        F.min(F.when(ok, F.col("fetched_at"))).alias("first_ok_at"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok_at"))


def retry_effectiveness(fetch_log: DataFrame) -> DataFrame:
    polls = poll_outcomes(attempts(fetch_log))
    retried = F.col("attempt_numbers") > 1
    return polls.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("polls"),
        _count_if(retried).alias("retried"),
        _count_if(retried & (F.coalesce(F.col("first_ok"), F.lit(0)) == 0)
                  & (F.col("later_ok") == 1)).alias("rescued"),
        _count_if(F.col("any_ok") == 0).alias("lost"),
        F.max("max_attempt").cast("int").alias("max_attempt"))


def feed_poll_gaps(fetch_log: DataFrame, bucket_polls: int = 1 << 16) -> DataFrame:
    """Runs of polls without a usable response, between consecutive successful polls.

    Successful polls are ordered per feed by poll number in blocks of
    ``bucket_polls``, so a feed with a very long history is still split over tasks.
    """
    ok = poll_outcomes(attempts(fetch_log)).where(F.col("any_ok") == 1)
    ok = ok.select("feed_id", "poll_id", "first_ok_at", "last_ok_at")
    prev = with_previous(ok, ["feed_id"], ["poll_id"], ["poll_id", "last_ok_at"],
                         block_bucket("poll_id", bucket_polls))
    gaps = prev.where(F.col("poll_id") - F.col("prev.poll_id") > 1)
    return gaps.select(
        "feed_id", F.col("prev.poll_id").alias("from_poll"), F.col("poll_id").alias("to_poll"),
        (F.col("poll_id") - F.col("prev.poll_id") - 1).alias("missed"),
        seconds_between("first_ok_at", "prev.last_ok_at").alias("gap_seconds"))


def fetch_latency_quantiles(fetch_log: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per-feed response-time percentiles within 1/accuracy rank error (GK sketch)."""
    a = fetch_log.where(F.col("status_code").isNotNull()).select(
        "fetch_id", "feed_id", "elapsed_ms").dropDuplicates(["fetch_id"])
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (a.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("feed_id", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p95"),
                    F.col("q")[2].cast("int").alias("p99")))


def rate_limit_windows(fetch_log: DataFrame) -> DataFrame:
    a = fetch_log.select("fetch_id", "feed_id", "url", "fetched_at", "status_code") \
        .dropDuplicates(["fetch_id"])
    a = a.select("feed_id", url_host("url").alias("host"),
                 utc_floor("fetched_at", 300).alias("window_start"),
                 (F.col("status_code") == 429).alias("t"))
    g = a.groupBy("host", "window_start").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("t")).alias("throttled"),
        F.count_distinct(F.when(F.col("t"), F.col("feed_id"))).alias("feeds"))
    return g.where(F.col("throttled") > 0)


def poll_start_lag(fetch_log: DataFrame, feeds: DataFrame) -> DataFrame:
    a = fetch_log.where(F.col("attempt") == 1).select(
        "fetch_id", "feed_id", "poll_id", "fetched_at").dropDuplicates(["fetch_id"])
    f = feeds.select("feed_id", "poll_seconds")
    j = a.join(f, "feed_id")
    sched_us = F.col("poll_id") * F.col("poll_seconds") * F.lit(1_000_000)
    lag = ((F.unix_micros("fetched_at") - sched_us) / 1e6).alias("lag_s")
    j = j.select("feed_id", "poll_seconds", lag)
    return j.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("lag_s").alias("mean_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        _count_if(F.col("lag_s") > F.col("poll_seconds")).alias("late_polls"),
        _count_if(F.col("lag_s") < 0).alias("early_polls"))


def feed_freshness(fetch_log: DataFrame, feeds: DataFrame) -> DataFrame:
    a = attempts(fetch_log)
    per_feed = a.groupBy("feed_id").agg(
        F.max("fetched_at").alias("last_attempt"),
        F.max(F.when(F.col("class") == "json_ok", F.col("fetched_at"))).alias("last_success"))
    log_end = fetch_log.agg(F.max("fetched_at")).scalar()
    f = feeds.where(F.col("enabled")).select("feed_id", "topic", "poll_seconds")
    j = f.join(per_feed, "feed_id", "left").withColumn("log_end", log_end)
    stale_s = seconds_between("log_end", "last_success")
    return j.select(
        "feed_id", "topic", "last_attempt", "last_success", stale_s.alias("stale_s"),
        (F.col("last_success").isNull() | (stale_s > 10 * F.col("poll_seconds"))).alias("stale"))


def feed_config_audit(fetch_log: DataFrame, feeds: DataFrame) -> DataFrame:
    a = attempts(fetch_log)
    per_feed = a.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("class") == "json_ok").alias("successes"),
        _count_if(F.col("class") != "transport").alias("reached"))
    shared = feeds.groupBy("topic").agg(F.count(F.lit(1)).alias("_feeds_on_topic"))
    j = feeds.join(per_feed, "feed_id", "left").join(shared, "topic", "left")
    n = F.coalesce(F.col("attempts"), F.lit(0))
    kind_prefix = F.concat(F.col("kind"), F.lit("-"))
    return j.select(
        "feed_id", "enabled",
        (F.col("_feeds_on_topic") > 1).alias("topic_shared"),
        n.alias("attempts"),
        F.coalesce(F.col("successes"), F.lit(0)).alias("successes"),
        ((n > 0) & (F.col("reached") == 0)).alias("unreachable"),
        (F.col("enabled") & (n == 0)).alias("never_polled"),
        F.lower(F.col("url")).startswith("http://").alias("insecure"),
        (~F.col("topic").startswith(kind_prefix) & (F.col("topic") != F.col("kind")))
        .alias("kind_topic_mismatch"))


def outcome_column(require_ok: bool = False) -> Column:
    """Ingest outcome of a fetch-log row.

    fetch_error (no response), not_json (body missing or not one JSON value),
    http_error (only with ``require_ok``: JSON with a status outside 2xx), accepted.
    The HTTP status alone never rejects a JSON body otherwise.
    """
    failed = F.col("error").isNotNull() | F.col("status_code").isNull()
    json_ok = F.col("body").isNotNull() & is_json(F.col("body"))
    outcome = F.when(failed, "fetch_error").when(~json_ok, "not_json")
    if require_ok:
        outcome = outcome.when(~F.col("status_code").between(200, 299), "http_error")
    return outcome.otherwise("accepted")


# Expected results as DuckDB SQL (tables registered as views under their names) for the
# fetch reports; the tests compare the Spark jobs with it.

FETCH_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT ON (fetch_id) * FROM fetch_log)
SELECT fetch_id, feed_id, poll_id, attempt, status_code,
       CASE WHEN error IS NOT NULL OR status_code IS NULL THEN 'transport'
            WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'empty'
            WHEN json_valid(body) AND status_code BETWEEN 200 AND 299 THEN 'json_ok'
            WHEN json_valid(body) THEN 'json_error'
            WHEN regexp_matches(body, '^\\s*<') THEN 'markup'
            WHEN regexp_matches(body, '^\\s*[\\{\\[]') THEN 'broken_json'
            ELSE 'other' END AS class,
       CAST(octet_length(encode(body)) AS INTEGER) AS body_bytes
FROM a
"""

RETRY_EFFECTIVENESS_SQL = """
WITH a AS (SELECT DISTINCT ON (fetch_id) *,
             coalesce(error IS NULL AND status_code BETWEEN 200 AND 299 AND body IS NOT NULL
                      AND NOT regexp_matches(body, '^\\s*$') AND json_valid(body), false) AS ok
           FROM fetch_log),
p AS (SELECT feed_id, poll_id, count(DISTINCT attempt) AS n, max(attempt) AS max_attempt,
             bool_or(ok AND attempt = 1) AS first_ok, bool_or(ok AND attempt > 1) AS later_ok,
             bool_or(ok) AS any_ok
      FROM a GROUP BY 1, 2)
SELECT feed_id, count(*) AS polls, count(*) FILTER (WHERE n > 1) AS retried,
       count(*) FILTER (WHERE n > 1 AND NOT first_ok AND later_ok) AS rescued,
       count(*) FILTER (WHERE NOT any_ok) AS lost, CAST(max(max_attempt) AS INTEGER) AS max_attempt
FROM p GROUP BY 1
"""

POLL_START_LAG_SQL = """
WITH a AS (SELECT DISTINCT ON (fetch_id) * FROM fetch_log WHERE attempt = 1),
j AS (SELECT a.feed_id, f.poll_seconds,
             (epoch_us(a.fetched_at) - a.poll_id * f.poll_seconds * 1000000) / 1e6 AS lag_s
      FROM a JOIN feeds f USING (feed_id))
SELECT feed_id, count(*) AS polls, avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > poll_seconds) AS late_polls,
       count(*) FILTER (WHERE lag_s < 0) AS early_polls
FROM j GROUP BY 1
"""

RATE_LIMIT_WINDOWS_SQL = """
WITH a AS (SELECT DISTINCT ON (fetch_id) feed_id, status_code,
             lower(regexp_extract(url, '://([^/?:]*)', 1)) AS host,
             to_timestamp(floor(epoch(fetched_at) / 300) * 300) AS window_start
           FROM fetch_log)
SELECT host, window_start, count(*) AS attempts,
       count(*) FILTER (WHERE status_code = 429) AS throttled,
       count(DISTINCT feed_id) FILTER (WHERE status_code = 429) AS feeds
FROM a GROUP BY 1, 2 HAVING count(*) FILTER (WHERE status_code = 429) > 0
"""
