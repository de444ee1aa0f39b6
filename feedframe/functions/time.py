"""Time bucketing in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_floor(ts: str | Column, seconds: int) -> Column:
    """The timestamp truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(_c(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(micros / step) * step)


def utc_hour(ts: str | Column) -> Column:
    return utc_floor(ts, 3600)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / 86_400_000_000).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 1e6
